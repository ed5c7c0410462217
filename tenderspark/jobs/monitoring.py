"""Write monitoring tables and files. Rerunning a day overwrites only that day's partition."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.operators import health, reports
from tenderspark.operators.field_quality import compute_field_quality
from tenderspark.operators.joins import last_per_key
from tenderspark.operators.lookups import Lookups
from tenderspark.operators.projection import spread
from tenderspark.sinks.files import Framing, write_files
from tenderspark.sinks.journal import Journal
from tenderspark.sources.tables import NoticeTables


def write_country_report(
    tender_df: DataFrame,
    buyers_df: DataFrame,
    lookups: Lookups,
    folder: str,
    report_date: date | None = None,
) -> DataFrame:
    """Write and return the country report for ``report_date``, or for every day on which a notice changed."""
    report_df = reports.country_report(tender_df, buyers_df, lookups, report_date)
    return _overwrite_daily_partitions(
        folder, "country_report", report_df, "country", report_date
    )


def write_source_report(
    tender_df: DataFrame,
    app_sources_df: DataFrame,
    lookups: Lookups,
    folder: str,
    report_date: date | None = None,
) -> DataFrame:
    """Write and return the source report for ``report_date``, or for every day on which a notice changed."""
    report_df = reports.source_report(tender_df, app_sources_df, lookups, report_date)
    return _overwrite_daily_partitions(
        folder, "source_report", report_df, "line_no", report_date
    )


def _overwrite_daily_partitions(
    folder: str,
    table_name: str,
    report_df: DataFrame,
    sort_column: str,
    report_date: date | None,
) -> DataFrame:
    journal = Journal(report_df.sparkSession, folder)
    with journal.new_batch() as batch:
        batch.write_days(table_name, report_df, "report_date", sort_column)
    return journal.read_days(
        table_name, report_df.schema, report_date and [report_date]
    )


def write_field_quality(
    tables: NoticeTables, log_lines_df: DataFrame, folder: str
) -> DataFrame:
    """Overwrite and return ``field_quality``, the completeness and failure metrics per source and stored column."""
    with Journal(log_lines_df.sparkSession, folder).new_batch() as batch:
        return batch.write("field_quality", compute_field_quality(tables, log_lines_df))


def publish_schedule(app_sources_df: DataFrame, folder: str) -> DataFrame:
    """Write ``schedule.json``, an object with the schedule of each region, and return the schedules."""
    schedules_df = reports.sources_by_region(app_sources_df)
    json_entry = F.btrim(
        F.to_json(F.create_map("region", "schedule"), {"ignoreNullFields": "false"}),
        F.lit("{}"),
    )
    entries_df = schedules_df.agg(
        F.array_join(F.sort_array(F.collect_list(json_entry)), ",\n").alias("content")
    )
    document_df = entries_df.selectExpr("'schedule.json' AS path", "content")
    write_files(document_df, folder, Framing(opening=b"{\n", closing=b"\n}\n"))
    return schedules_df


def upsert_health(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert new health rows into the existing ones, keyed by source and day."""
    combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        updates_df.withColumn("is_new", F.lit(True))
    )
    return last_per_key(combined_df, health.HEALTH_KEY, ["is_new"]).drop("is_new")


def update_health(
    log_lines_df: DataFrame,
    files_df: DataFrame,
    app_sources_df: DataFrame,
    folder: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Upsert ``health`` rows for one day, a date range or every day with logs, and return the full table."""
    journal = Journal(log_lines_df.sparkSession, folder)
    files_df = health.files_by_source_and_day(files_df)
    dates_df, in_date_range = None, F.lit(True)
    if start_date is not None:
        end_date = end_date or start_date
        dates_df = journal.spark.range(1).select(
            F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        in_date_range = F.col("visit_date").between(start_date, end_date)
        log_lines_df = log_lines_df.filter(
            F.col("log_date").between(start_date, end_date)
        )
    counts_df = health.count_notice_types(spread(files_df.filter(in_date_range)))
    updates_df = health.build_source_health(
        health.compute_run_status(log_lines_df, app_sources_df, dates_df), counts_df
    )
    existing_df = journal.read_days("health", updates_df.schema).filter(in_date_range)
    with journal.new_batch() as batch:
        batch.write_days(
            "health",
            upsert_health(existing_df, updates_df),
            "visit_date",
            "internal_code",
        )
    return journal.read_days("health", updates_df.schema)
