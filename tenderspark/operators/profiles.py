"""Source profiles: per-source defaults and parsing rules from the source registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.dates import compile_date_format, truncate_to_day
from tenderspark.operators.joins import broadcast_if_files_small, first_per_key


def build_source_profiles(app_sources: DataFrame) -> DataFrame:
    """Return one ``profile`` per ``script_name``, keeping the first registry row for duplicate source codes."""
    registered = app_sources.filter("internal_code IS NOT NULL")
    return (
        first_per_key(registered, ["internal_code"], ["appsource_dataid"])
        .withColumn(
            "date_formats",
            F.transform(F.array_compact("date_formats"), compile_date_format),
        )
        .selectExpr("internal_code AS script_name", "struct(*) AS profile")
    )


def with_profile(
    df: DataFrame, profiles: DataFrame, source_col: str = "script_name"
) -> DataFrame:
    """Add each row's source ``profile``, or null if the source is not registered."""
    return df.join(
        broadcast_if_files_small(profiles.withColumnRenamed("script_name", source_col)),
        source_col,
        "left",
    )


def get_live_sources(profiles: DataFrame) -> DataFrame:
    """Return the ``script_name`` of each source on the customer feed's allow-list."""
    return profiles.filter("profile.is_live").select("script_name")


def get_publish_threshold(crawl_time_col: str) -> Column:
    """Return the earliest publish time to include: midnight on the backfill start date, or on the day before the crawl."""
    return truncate_to_day(
        F.expr(
            f"coalesce(profile.backfill_from, date_sub(CAST({crawl_time_col} AS DATE), 1))"
        )
    )
