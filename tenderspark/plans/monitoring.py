"""Queries for daily reports, source health and source schedules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark.jobs import monitoring
from tenderspark.operators import health
from tenderspark.sources.tables import Tables
from tenderspark.storage import scratch_folder


def country_report(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Report published tenders and awards by day and buyer country."""
    tables = Tables(spark, folder)
    output_dir = scratch_folder(spark, "country-report")
    buyers = tables.read("customer_details")
    return monitoring.write_country_report(
        tables.read("tender"), buyers, tables.lookups, output_dir, day
    )


def source_report(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Report published and pending notices by day and source."""
    tables = Tables(spark, folder)
    output_dir = scratch_folder(spark, "source-report")
    registry = tables.read("app_sources")
    return monitoring.write_source_report(
        tables.read("tender"), registry, tables.lookups, output_dir, day
    )


def region_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the schedule of active sources for each region."""
    return monitoring.publish_schedule(
        Tables(spark, folder).read("app_sources"), scratch_folder(spark, "schedule")
    )


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily run status of each monitored source."""
    tables = Tables(spark, folder)
    return health.compute_run_status(
        tables.read("log_lines"), tables.read("app_sources")
    )


def health_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Group sources by day and run status."""
    return health.build_health_digest(run_status(spark, folder))


def daily_source_health(spark: SparkSession, folder: str) -> DataFrame:
    """Build the health table for all days, then reprocess the last day to simulate an end-of-day run."""
    tables = Tables(spark, folder)
    output_dir = scratch_folder(spark, "health")
    log_lines = tables.read("log_lines")
    files = tables.inbox("notices")
    registry = tables.read("app_sources")
    monitoring.update_health(log_lines, files, registry, output_dir)
    last_day = log_lines.agg(F.max("log_date")).first()[0]
    return monitoring.update_health(
        log_lines, files, registry, output_dir, last_day
    ).drop("file_names")


def source_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report completeness and logged failures for each source and stored column."""
    tables = Tables(spark, folder)
    return monitoring.write_field_quality(
        tables.notices, tables.read("log_lines"), scratch_folder(spark, "quality")
    )
