"""Streaming export of changed notices."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderspark import storage
from tenderspark.documents.feed import export_feed
from tenderspark.jobs.exporting import write_feed_batch, write_xml_batch
from tenderspark.operators.publishing import select_exportable
from tenderspark.sinks.batches import STAMP_FORMAT
from tenderspark.sinks.journal import Batch
from tenderspark.sources.tables import NoticeTables
from tenderspark.streaming.batches import start_journaled_stream


def stream_export(
    changes_df: DataFrame,
    tables: NoticeTables,
    profiles_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write feed files for a stream of changed notices, looking up their child records in ``tables``.

    Each micro-batch writes to ``<folder>/files/batch=<n>`` and then logs its notices in ``export_log``.
    """

    def export_batch(batch_df: DataFrame, batch: Batch) -> None:
        with storage.cached(batch_df):
            feed = export_feed(replace(tables, tender=batch_df), profiles_df)
            write_feed_batch(
                feed, batch, _get_batch_run_time(batch_df.sparkSession, batch)
            )

    return start_journaled_stream(changes_df, folder, export_batch, trigger_interval)


def stream_export_xml(
    changes_df: DataFrame,
    tables: NoticeTables,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write XML files for a stream of changed notices. See :func:`stream_export`."""

    def export_batch(batch_df: DataFrame, batch: Batch) -> None:
        with storage.cached(batch_df):
            write_xml_batch(
                tables,
                batch_df,
                batch,
                _get_batch_run_time(batch_df.sparkSession, batch),
            )

    return start_journaled_stream(
        select_exportable(changes_df).filter("script_name IS NOT NULL"),
        folder,
        export_batch,
        trigger_interval,
    )


def _get_batch_run_time(spark: SparkSession, batch: Batch) -> datetime:
    """Return the time of the batch's first attempt, persisted so that a replay writes the same file names."""
    marker_folder = batch.file_folder("_started")
    if not storage.list_names(spark, marker_folder):
        storage.create_marker(
            spark, f"{marker_folder}/{datetime.now(UTC):{STAMP_FORMAT}}"
        )
    return datetime.strptime(storage.list_names(spark, marker_folder)[0], STAMP_FORMAT)
