"""Incrementally update each source's run status from its log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderspark import schemas
from tenderspark.operators.health import (
    aggregate_log_signals,
    summarize_logs,
    extract_log_signals,
)
from tenderspark.sinks.journal import Batch, Journal
from tenderspark.storage import cached
from tenderspark.streaming.batches import start_journaled_stream

LOG_INDICATORS_SCHEMA = schemas.record(
    (schemas.STRING, "script_name"),
    (schemas.DATE, "log_date"),
    (schemas.BIGINT, "lines"),
    (schemas.INT, "strength"),
    (
        schemas.record((schemas.BIGINT, "line_id"), (schemas.STRING, "time")),
        "started ended",
    ),
)


def stream_status(
    log_lines_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the ``status`` table by source and day from a stream of log lines.

    That table is the only state. Each micro-batch reads and rewrites only the date partitions it touches,
    so lines can arrive arbitrarily late and old partitions add no processing cost.
    """

    def upsert_status(batch_df: DataFrame, batch: Batch) -> None:
        with cached(aggregate_log_signals(extract_log_signals(batch_df))) as updates_df:
            log_dates = [
                row.log_date
                for row in updates_df.select("log_date").distinct().collect()
            ]
            existing_df = Journal(batch_df.sparkSession, folder).read_days(
                "status", LOG_INDICATORS_SCHEMA, log_dates
            )
            batch.write_days(
                "status",
                aggregate_log_signals(existing_df.union(updates_df)),
                "log_date",
                "script_name",
            )

    return start_journaled_stream(log_lines_df, folder, upsert_status, trigger_interval)


def read_current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``lines``, ``log_status``, ``start_time`` and ``end_time`` for each source and day."""
    return summarize_logs(
        Journal(spark, folder).read_days("status", LOG_INDICATORS_SCHEMA)
    )
