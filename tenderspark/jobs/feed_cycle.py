"""Recurring feed job: export and validate changed notices, deliver valid documents and unpublish invalid ones.

Within the job folder, ``runs/<time>`` holds a run's ``files`` and their ``valid`` and ``invalid`` splits,
and ``feed`` is the delivery directory. The log is kept in the store so it commits atomically with the cleared flags.
"""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tenderspark import storage
from tenderspark.documents.feed import (
    DOCUMENT_SORT_COLUMNS,
    build_feed,
    feed_to_json,
    select_for_feed,
)
from tenderspark.jobs.delivering import (
    feed_file_name,
    build_delivery_path,
    route_documents,
)
from tenderspark.jobs.exporting import (
    FEED_LOG_SCHEMA,
    validate_feed_files,
    build_feed_log_rows,
    split_feed_files,
)
from tenderspark.operators.publishing import select_without_orphans, unpublish_invalid
from tenderspark.sinks.batches import EXPORT_FILE_SIZE, JSON_ARRAY, write_batches
from tenderspark.sinks.files import write_files
from tenderspark.sources.tables import Tables

# Sorts chronologically and can be parsed by ``datetime.fromisoformat``.
RUN_NAME_FORMAT = "%Y%m%dT%H%M%S.%f"


def run_feed_cycle(tables: Tables, folder: str, run_time: datetime) -> Tables:
    """Process notices changed after the last logged run, up to ``run_time``, and return the refreshed store.

    Runs interrupted before being logged are retried first, with their original timestamps and thus the same file names.
    """
    started_run_times = set(
        map(datetime.fromisoformat, storage.list_names(tables.spark, f"{folder}/runs"))
    )
    watermark = (
        tables.journal.read_latest("feed_log", FEED_LOG_SCHEMA)
        .agg(F.max("created_time"))
        .first()[0]
    )
    for timestamp in sorted(started_run_times | {run_time}):
        if watermark is None or timestamp > watermark:
            _run_once(
                tables,
                folder,
                watermark and watermark + timedelta(microseconds=1),
                timestamp,
            )
            tables, watermark = tables.refreshed(), timestamp
    return tables


def _run_once(
    tables: Tables, folder: str, start_time: datetime | None, run_time: datetime
) -> None:
    pending_df = select_for_feed(
        tables.notices.tender, tables.profiles, start_time, run_time
    )
    if pending_df.isEmpty():
        return
    run_folder = f"{folder}/runs/{run_time:{RUN_NAME_FORMAT}}"
    documents_df = feed_to_json(
        build_feed(select_without_orphans(tables.notices, pending_df), tables.profiles)
    )
    write_batches(
        documents_df,
        f"{run_folder}/files",
        DOCUMENT_SORT_COLUMNS,
        run_time,
        EXPORT_FILE_SIZE,
    )
    with storage.cached(
        validate_feed_files(tables.spark, f"{run_folder}/files")
    ) as validated_df, tables.change() as batch:
        split_feed_files(validated_df, run_folder)
        valid_df = route_documents(
            validated_df.filter("status = 'valid'"), tables.profiles, run_time
        ).filter("route IS NOT NULL")
        delivery_df = valid_df.withColumn(
            "path", build_delivery_path("feed", "route", feed_file_name(run_time))
        )
        write_files(
            delivery_df.withColumn("content", F.col("document")),
            folder,
            JSON_ARRAY.framing,
            ["position"],
        )
        invalid_df = validated_df.filter("status = 'invalid'")
        if not invalid_df.isEmpty():
            batch.write("tender", unpublish_invalid(tables.notices.tender, invalid_df))
        batch.write("feed_log", build_feed_log_rows(pending_df, run_time))
