"""Daily publication reports and source schedules."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import codes
from tenderspark.functions.dates import timestamp_literal
from tenderspark.operators.lookups import Lookups
from tenderspark.operators.sequence import with_row_numbers

UNKNOWN_NAME = "None"
# Placeholder for a null code, left in the registry by a legacy database export.
PLACEHOLDER_CODE = "NULL::character varying"
SCHEDULED_STATUSES = (1, 13)
WINDOWS_INSTANCE = 1


def cross_join_days(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Cross join with the distinct dates in a single-column DataFrame. Dates have low cardinality, so fit in one array."""
    (date_col,) = dates.columns
    return df.withColumn(
        date_col, dates.agg(F.collect_set(date_col)).scalar()
    ).withColumn(date_col, F.explode(date_col))


def filter_updated_on(tender: DataFrame, day: date | None) -> DataFrame:
    """Return notices last updated on ``day`` (any day if ``None``), adding the update date as ``report_date``."""
    if day is not None:
        start = datetime.combine(day, time.min)
        updated_at = F.col("update_date")
        tender = tender.filter(
            (updated_at >= timestamp_literal(start))
            & (updated_at < timestamp_literal(start + timedelta(days=1)))
        )
    return tender.filter("update_date IS NOT NULL").withColumn(
        "report_date", F.to_date("update_date")
    )


def _report_days(notices: DataFrame, day: date | None) -> DataFrame:
    if day is None:
        return notices.select("report_date")
    return notices.sparkSession.range(1).select(F.lit(day).alias("report_date"))


def count_published_by_day(tender: DataFrame, day: date | None = None) -> DataFrame:
    """Count published notices per ``report_date`` as ``day_total``."""
    return (
        filter_updated_on(tender, day)
        .filter("is_published")
        .groupBy("report_date")
        .agg(F.count("*").alias("day_total"))
    )


def country_report(
    tender: DataFrame, buyers: DataFrame, lookups: Lookups, day: date | None = None
) -> DataFrame:
    """Count published tenders and awards per day and buyer country, with zeros for countries without activity.

    A notice is counted once per buyer, so the counts may not sum to ``day_total``.
    """
    notices = filter_updated_on(tender, day)
    buyer_counts = buyers.groupBy(
        "posting_id", F.col("org_country").alias("country")
    ).agg(F.count("*").alias("buyers"))
    notice_counts = (
        notices.filter("is_published")
        .join(buyer_counts, "posting_id", "left")
        .selectExpr(
            "report_date",
            "country",
            f"IF(notice_type <> {codes.AWARD}, coalesce(buyers, 1), 0) AS tenders",
            f"IF(notice_type = {codes.AWARD}, coalesce(buyers, 1), 0) AS awards",
        )
    )
    country_names = lookups.mapping("country_name", "exact_key").toDF("country", "name")
    return (
        notice_counts.unionByName(
            cross_join_days(country_names, _report_days(notices, day)),
            allowMissingColumns=True,
        )
        .groupBy("report_date", "country")
        .agg(
            F.coalesce(F.max("name"), F.lit(UNKNOWN_NAME)).alias("country_name"),
            F.zeroifnull(F.sum("tenders")).alias("tender_count"),
            F.zeroifnull(F.sum("awards")).alias("award_count"),
        )
        .join(count_published_by_day(tender, day), "report_date", "left")
        .fillna(0, ["day_total"])
    )


def source_report(
    tender: DataFrame, app_sources: DataFrame, lookups: Lookups, day: date | None = None
) -> DataFrame:
    """Count published and pending notices per day, with one numbered row for each registered or active source.

    Sources with at least one notice that day are numbered first.
    """
    notices = filter_updated_on(tender, day)
    activity = notices.groupBy("report_date", "script_name").agg(
        F.expr("count_if(is_published) AS published"),
        F.expr("count_if(NOT is_published) AS pending"),
    )
    registry = (
        lookups.map_values(
            app_sources, F.col("status").cast("string"), "status", "status_name"
        )
        .filter(
            (F.col("internal_code") != PLACEHOLDER_CODE) & F.isnotnull("status_name")
        )
        .selectExpr("internal_code AS script_name", "appsource_dataid", "status_name")
    )
    report_rows = (
        cross_join_days(registry, _report_days(notices, day))
        .join(activity, ["report_date", "script_name"], "full")
        .selectExpr(
            "*", "published IS NULL AS is_idle", "script_name IS NULL AS is_unnamed"
        )
    )
    return (
        with_row_numbers(
            report_rows,
            ["report_date"],
            ["is_idle", "is_unnamed", "script_name", "appsource_dataid"],
            "line_no",
        )
        .join(count_published_by_day(tender, day), "report_date", "left")
        .fillna(
            {"status_name": UNKNOWN_NAME, "published": 0, "pending": 0, "day_total": 0}
        )
        .selectExpr(
            "report_date",
            "CAST(line_no AS INT)",
            "script_name",
            "appsource_dataid",
            "status_name",
            "published",
            "pending",
            "day_total",
        )
    )


def sources_by_region(app_sources: DataFrame) -> DataFrame:
    """Return each region's ``schedule`` of active sources, in registry order."""
    schedule_entry = (
        "struct(internal_code AS script_name, scheduled_time,"
        f" IF(instance_name = {WINDOWS_INSTANCE}, 'Windows', 'Linux') AS server)"
    )
    return (
        app_sources.filter(f"status IN {SCHEDULED_STATUSES} AND region IS NOT NULL")
        .groupBy("region")
        .agg(
            F.expr("CAST(count(*) AS INT) AS sources"),
            F.expr(
                f"sort_array(collect_list(struct(appsource_dataid, {schedule_entry} AS entry))).entry AS schedule"
            ),
        )
    )
