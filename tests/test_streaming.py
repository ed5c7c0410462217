"""Tests for the streaming queries across multiple micro-batches and restarts."""

import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from tenderspark import schemas
from tenderspark.jobs.exporting import FEED_LOG_SCHEMA
from tenderspark.sinks.journal import Journal
from tenderspark.sources.exported import read_xml_documents
from tenderspark.streaming.batches import make_idempotent_writer
from tenderspark.streaming.dedup import (
    RECENT_NOTICES_SCHEMA,
    get_covering_batches,
    read_deduplicated_notices,
    stream_dedup,
)
from tenderspark.streaming.export import stream_export, stream_export_xml
from tenderspark.streaming.status import read_current_status, stream_status
from tests.building import (
    NOW,
    read_files,
    read_json_documents,
    make_notice_tables,
    profiles,
    stored_notice,
    table,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a table directory and returns a streaming DataFrame over it."""

    def append_and_read_stream(table_name: str, *rows):
        table(table_name, *rows).write.mode("append").parquet(
            str(tmp_path / table_name)
        )
        return spark.readStream.schema(schemas.TABLES[table_name]).parquet(
            str(tmp_path / table_name)
        )

    return append_and_read_stream


def test_micro_batch_replay_is_idempotent(spark, output):
    write_batch = make_idempotent_writer(
        output, lambda df, batch: batch.write("numbers", df)
    )
    for batch_id in (0, 1, 1):
        write_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(
        Journal(spark, output).read_all("numbers", spark.range(0).schema), "id"
    ) == [0, 1]


def test_dedup_still_drops_duplicates_after_state_eviction(spark, output, deliver):
    day = timedelta(days=1)
    input_batches = [
        [(1, 1, "xx_a", NOW, "A"), (2, 1, "xx_a", NOW, " A ")],
        [(3, 2, "xx_a", NOW + 30 * day, "B")],
        [
            (4, 3, "xx_a", NOW + day, "A"),
            (5, 3, "xx_a", NOW + 31 * day, "B"),
            (6, 4, "xx_a", NOW - 99 * day, None),
        ],
    ]
    for rows in input_batches:
        stream_dedup(
            deliver("listing_rows", *rows), output, horizon=7 * day
        ).awaitTermination()
    assert values(read_deduplicated_notices(spark, output), "row_id", "notice_no") == [
        (1, "A"),
        (3, "B"),
        (6, ""),
    ]
    journal = Journal(spark, output)
    recent_df = journal.read_batches(
        "recent", RECENT_NOTICES_SCHEMA, get_covering_batches(journal)
    )
    assert values(recent_df, "crawled_at") == [NOW + 30 * day, NOW + 31 * day]


def test_dedup_limits_directories_read_as_batches_accumulate(
    spark, tmp_path, output, monkeypatch
):
    batch_counts = []
    original_read_batches = Journal.read_batches

    def spy_read_batches(journal, name, schema, batches):
        batch_counts.append(len(batches))
        return original_read_batches(journal, name, schema, batches)

    for n in range(9):
        rows = [
            (10 * n + step, n, "xx_a", NOW + timedelta(days=30 * n), str(n // step))
            for step in (1, 3)
        ]
        table("listing_rows", *rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "rows")
        )
    stream_reader = spark.readStream.schema(schemas.LISTING_ROWS).option(
        "maxFilesPerTrigger", 1
    )
    with monkeypatch.context() as patch:
        patch.setattr(Journal, "read_batches", spy_read_batches)
        stream_dedup(
            stream_reader.parquet(str(tmp_path / "rows")), output
        ).awaitTermination()
    assert (Journal(spark, output).last_number(), max(batch_counts)) == (9, 3)
    assert values(read_deduplicated_notices(spark, output), "notice_no") == [
        str(n) for n in range(9)
    ]


def test_changes_are_exported_and_logged_exactly_once_after_failure(
    spark, output, deliver, stopped_before_commit
):
    def run_export_stream(*notices):
        changes_df = deliver("tender", *notices)
        stream_export(
            changes_df, make_notice_tables(), profiles(xx_a={"is_live": True}), output
        ).awaitTermination()

    with stopped_before_commit():
        run_export_stream(stored_notice(1, update_date=None))
    published_files = read_files(f"{output}/files")
    time.sleep(1)
    run_export_stream(stored_notice(2), stored_notice(3, is_published=False))
    assert (
        published_files.items() < read_files(f"{output}/files").items()
        and len(read_files(f"{output}/files")) == 2
    )
    assert [
        document["identifier"] for document in read_json_documents(f"{output}/files")
    ] == ["1", "2"]
    assert values(
        Journal(spark, output).read_all("export_log", FEED_LOG_SCHEMA), "posting_id"
    ) == [1, 2]


def test_changes_are_exported_as_xml_per_micro_batch(spark, output, deliver):
    for notices in (
        [stored_notice(1), stored_notice(2, completed_steps="deleted")],
        [stored_notice(3)],
    ):
        stream_export_xml(
            deliver("tender", *notices), make_notice_tables(), output
        ).awaitTermination()
    assert values(
        read_xml_documents(spark, f"{output}/files"), "batch", "notice_id"
    ) == [(1, 1), (2, 3)]


def test_late_log_lines_update_daily_status_without_double_counting(
    spark, output, deliver, stopped_before_commit
):
    def run_status_stream(*lines):
        rows = ((line_id, "xx_a", NOW.date(), text) for line_id, text in lines)
        stream_status(deliver("log_lines", *rows), output).awaitTermination()
        return values(
            read_current_status(spark, output),
            "lines",
            "log_status",
            "start_time",
            "end_time",
        )

    assert run_status_stream((9, "later,1 Finished processing.")) == [
        (1, "Done", "NA", "later")
    ]
    with stopped_before_commit():
        run_status_stream((2, "earlier,1 Finished processing."))
    start_line = "first,1 INFO: Scraping from or greater than: x"
    assert run_status_stream((1, start_line), (3, "Message:")) == [
        (4, "Error", "first", "later")
    ]


def test_status_stream_rewrites_only_affected_date_partitions(spark, output, deliver):
    today = NOW.date()
    yesterday = NOW.date() - timedelta(days=1)
    for lines in (
        [(1, "xx_a", yesterday, ""), (2, "xx_a", today, "")],
        [(3, "xx_b", today, "")],
    ):
        stream_status(deliver("log_lines", *lines), output).awaitTermination()
    assert [
        len(list(partition_dir.glob("batch=*")))
        for partition_dir in sorted(Path(output).glob("status/log_date=*"))
    ] == [1, 2]
    statuses = values(
        read_current_status(spark, output), "log_date", "script_name", "lines"
    )
    assert statuses == [(yesterday, "xx_a", 1), (today, "xx_a", 1), (today, "xx_b", 1)]
