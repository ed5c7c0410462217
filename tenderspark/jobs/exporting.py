"""Export stored notices to files: the customer feed, incremental XML and full JSON."""

import hashlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.documents.canonical import with_json_document
from tenderspark.documents.feed import DOCUMENT_SORT_COLUMNS, feed_to_json
from tenderspark.documents.xml import export_xml
from tenderspark.functions.dates import timestamp_literal
from tenderspark.functions.identity import hash_columns
from tenderspark.functions.variants import get_json_field
from tenderspark.operators.nesting import nest_notices
from tenderspark.operators.publishing import (
    select_without_orphans,
    select_exportable,
    unpublish_invalid,
)
from tenderspark.operators.validation import FEED_RULES, Rule, validate_records
from tenderspark.sinks.batches import (
    EXPORT_FILE_SIZE,
    JSON_ARRAY,
    XML_NOTICES,
    write_batches,
)
from tenderspark.sinks.files import write_files
from tenderspark.sinks.journal import Batch, Journal
from tenderspark.sources.exported import read_batch_files
from tenderspark.sources.json_files import read_json_records
from tenderspark.sources.tables import NoticeTables

FEED_LOG_SCHEMA = schemas.record(
    (schemas.STRING, "id script_name"),
    (schemas.BIGINT, "posting_id"),
    (schemas.TIMESTAMP, "created_time"),
)
XML_LOG_SCHEMA = schemas.record(
    (schemas.STRING, "script_name"),
    (schemas.BIGINT, "notices"),
    (schemas.TIMESTAMP, "created_time"),
)


@dataclass(frozen=True)
class FeedValidationResult:
    """Validated ``documents`` with status and errors, the updated ``tender`` table, and the path to the split files."""

    documents: DataFrame
    tender: DataFrame
    files: str


def write_feed_batch(
    feed_df: DataFrame,
    batch: Batch,
    run_time: datetime,
    file_size: int = EXPORT_FILE_SIZE,
) -> None:
    """Write the feed files and, once that succeeds, log one row per notice to ``export_log``."""
    documents_df = feed_to_json(feed_df)
    write_batches(
        documents_df,
        batch.file_folder("files"),
        DOCUMENT_SORT_COLUMNS,
        run_time,
        file_size,
    )
    batch.write("export_log", build_feed_log_rows(documents_df, run_time))


def build_feed_log_rows(exported_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build one :data:`FEED_LOG_SCHEMA` row per distinct notice in the exported notices or documents."""
    notices_df = exported_df.select(
        "script_name", "posting_id", timestamp_literal(run_time).alias("created_time")
    ).distinct()
    return notices_df.withColumn("id", hash_columns("posting_id", "created_time"))


def write_feed(
    feed_df: DataFrame,
    folder: str,
    run_time: datetime,
    file_size: int = EXPORT_FILE_SIZE,
) -> str:
    """Write and log the result of :func:`tenderspark.documents.feed.export_feed`, and return the output folder."""
    with Journal(feed_df.sparkSession, folder).new_batch() as batch:
        write_feed_batch(feed_df, batch, run_time, file_size)
    return batch.file_folder("files")


def validate_feed_files(
    spark: SparkSession, folder: str, rules: Sequence[Rule] = FEED_RULES
) -> DataFrame:
    """Validate feed files and return each ``document`` with its file, ``position``, ``status`` and ``errors``."""
    validated_df = validate_records(
        read_json_records(read_batch_files(spark, folder)), rules
    )
    return validated_df.select(
        F.substring_index("path", "/", -2).alias("path"),
        F.regexp_extract("path", r"/file_no=([0-9]+)/[^/]*\z", 1)
        .try_cast("int")
        .alias("file_no"),
        get_json_field("record", "identifier", "bigint").alias("posting_id"),
        get_json_field("record", "sourceName", "string").alias("script_name"),
        F.col("json_text").alias("document"),
        *("position", "status", "errors", "content"),
    )


def split_feed_files(validated_df: DataFrame, folder: str) -> None:
    """Split each file's documents by status into files under ``valid`` and ``invalid``, skipping empty outputs."""
    parsed_df = validated_df.filter("status <> 'failed'")
    output_df = parsed_df.selectExpr(
        "concat(status, '/', path) AS path", "position", "document AS content"
    )
    write_files(output_df, folder, JSON_ARRAY.framing, ["position"])


def validate_feed(
    feed_folder: str,
    tender_df: DataFrame,
    output_folder: str,
    rules: Sequence[Rule] = FEED_RULES,
) -> FeedValidationResult:
    """Validate exported feed files and unpublish every notice that has an invalid document.

    Only files under ``valid`` should be delivered. The ``documents`` table is partitioned by status,
    with unparseable files quarantined in ``failed``. The ``tender`` table holds the updated copy.
    """
    with Journal(tender_df.sparkSession, output_folder).new_batch() as batch:
        documents_df = batch.write(
            "documents",
            validate_feed_files(tender_df.sparkSession, feed_folder, rules),
            "status",
        )
        split_feed_files(documents_df, batch.file_folder("files"))
        updated_df = batch.write(
            "tender",
            unpublish_invalid(tender_df, documents_df.filter("status = 'invalid'")),
        )
    return FeedValidationResult(documents_df, updated_df, batch.file_folder("files"))


def select_changed_notices(
    log_df: DataFrame, tender_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return exportable notices updated after the last logged run, up to and including ``run_time``."""
    exportable_df = select_exportable(tender_df, end=run_time).filter(
        "script_name IS NOT NULL"
    )
    watermark = log_df.agg(F.max("created_time")).first()[0]
    return (
        exportable_df
        if watermark is None
        else exportable_df.filter(F.col("update_date") > timestamp_literal(watermark))
    )


def write_xml_batch(
    tables: NoticeTables,
    notices_df: DataFrame,
    batch: Batch,
    run_time: datetime,
    file_size: int = EXPORT_FILE_SIZE,
) -> None:
    """Write the given notices as XML files and, once that succeeds, log one row per source to ``export_log``."""
    documents_df = export_xml(tables, notices_df)
    write_batches(
        documents_df,
        batch.file_folder("files"),
        ["posting_id"],
        run_time,
        file_size,
        XML_NOTICES,
    )
    source_counts_df = notices_df.groupBy("script_name").agg(
        F.count("*").alias("notices")
    )
    batch.write(
        "export_log",
        source_counts_df.withColumn("created_time", timestamp_literal(run_time)),
    )


def export_changed_xml(
    tables: NoticeTables,
    folder: str,
    run_time: datetime,
    file_size: int = EXPORT_FILE_SIZE,
) -> str | None:
    """Export notices changed since the last run as XML. Return the output folder, or ``None`` if nothing changed.

    Sources are logged only after the files are written. A run that fails before then does not advance
    the watermark, and the next run overwrites its files.
    """
    journal = Journal(tables.tender.sparkSession, folder)
    changed_df = select_changed_notices(
        journal.read_all("export_log", XML_LOG_SCHEMA), tables.tender, run_time
    )
    if changed_df.isEmpty():
        return None
    with journal.new_batch() as batch:
        write_xml_batch(tables, changed_df, batch, run_time, file_size)
    return batch.file_folder("files")


def export_full_json(
    tables: NoticeTables,
    folder: str,
    start_date: date,
    end_date: date,
    sources: Collection[str] | None = None,
    file_size: int = EXPORT_FILE_SIZE,
) -> str:
    """Export notices last updated within a date range as full JSON documents, and return the output folder.

    Folder and file names are derived from the dates and sources, so a rerun overwrites the same files.
    """
    start = datetime.combine(start_date, time.min)
    end = datetime.combine(end_date, time.max)
    exportable_df = select_exportable(tables.tender, start, end, sources).filter(
        "script_name IS NOT NULL"
    )
    documents_df = with_json_document(
        nest_notices(select_without_orphans(tables, exportable_df)), keep_nulls=True
    )
    sources_suffix = (
        "all"
        if sources is None
        else hashlib.sha256(repr(sorted(sources)).encode()).hexdigest()[:12]
    )
    output_folder = f"{folder}/{start_date}_{end_date}_{sources_suffix}"
    write_batches(documents_df, output_folder, ["posting_id"], end, file_size)
    return output_folder
