"""End-to-end pipeline from landed notice files or raw sources to the delivered feed: import, store, export.

Each stage commits independently and tracks its progress, so runs are incremental. A run completes
any pending work from earlier runs before ingesting new files. Feed files are written under
``<folder>/feed``, or under ``<folder>/withheld`` for skipped and rejected sources.
"""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import schemas, storage
from tenderspark.documents.feed import DOCUMENT_SORT_COLUMNS, build_feed, feed_to_json
from tenderspark.jobs import capturing, loading, storing
from tenderspark.jobs.delivering import (
    append_file_number,
    build_delivery_path,
    route_documents,
)
from tenderspark.operators.conform import union_sources
from tenderspark.operators.delivery import delivery_tier
from tenderspark.operators.joins import (
    broadcast_if_result_small,
    skew_safe_join,
    filter_by_keys,
)
from tenderspark.operators.nesting import count_children
from tenderspark.operators.profiles import with_profile
from tenderspark.operators.publishing import select_without_orphans
from tenderspark.session import HUGE_METHOD_LIMIT_KEY, SETTINGS, setting
from tenderspark.sinks.batches import (
    EXPORT_FILE_SIZE,
    JSON_ARRAY,
    assign_batches,
    stamped_name,
)
from tenderspark.sinks.files import write_presorted_files
from tenderspark.sinks.journal import Batch, Journal
from tenderspark.sources.inbox import Files, visible_files
from tenderspark.sources.tables import Tables

DELIVERED_DOCUMENTS_SCHEMA = schemas.record(
    (schemas.STRING, "script_name"),
    (schemas.BIGINT, "posting_id"),
    (schemas.STRING, "country path"),
)
IS_DELIVERABLE = "is_published AND notice_text IS NOT NULL AND notice_title IS NOT NULL"
ORIGINS = ("portal", "xml", "csv", "bulletin")


def run_landing_to_delivery(
    files: Files, profiles: DataFrame, folder: str
) -> DataFrame:
    """Import new notice files, then upsert and deliver the new and updated notices.

    Returns each source's tier and cumulative totals. A notice is counted once regardless of how often it changed.
    """
    pipeline = Pipeline(profiles, folder, storing.LANDED_VERSIONING)
    pipeline.catch_up()
    loading.import_landing(files, pipeline.imports.folder)
    pipeline.catch_up()

    tables = pipeline.store.notices
    child_tables = {"lots": tables.lot_details, "awards": tables.award_details}
    documents_per_file = pipeline.documents().groupBy("script_name", "path").count()
    totals = _sum_by_key(
        "script_name",
        pipeline.record_counts()
        .filter("status = 'valid'")
        .select("script_name", "records"),
        tables.tender.selectExpr("script_name", "1 AS notices"),
        documents_per_file.selectExpr(
            "script_name", "count AS documents", "1 AS files"
        ),
        count_children(tables.tender.filter(IS_DELIVERABLE), child_tables).select(
            "script_name", *child_tables
        ),
    )
    tier = delivery_tier("script_name").alias("tier")
    return with_profile(totals, profiles).select(
        "script_name", tier, *totals.columns[1:]
    )


def run_sources_to_feed(
    tables: Tables, folder: str, run_time: datetime, origins: Collection[str] = ORIGINS
) -> DataFrame:
    """Write landing files for new data from the given ``origins``, then import, store and deliver their notices.

    Returns cumulative ``read``, ``invalid``, ``repeated`` and ``exported`` notice counts per origin.
    """
    lookups = tables.lookups
    pages = tables.read("portal_pages")
    producers = {
        "portal": partial(capturing.capture_notices, pages, tables.profiles),
        "xml": partial(loading.load_bulk_xml, tables.inbox("xml")),
        "csv": partial(loading.load_bulk_csv, tables.inbox("csv")),
        "bulletin": partial(loading.load_bulletins, tables.inbox("bulletin")),
    }
    pipeline = Pipeline(tables.profiles, folder, storing.PRODUCED_VERSIONING)
    # Full notices are wide rows, so apply the library's codegen method size limit even in an external session.
    with setting(tables.spark, HUGE_METHOD_LIMIT_KEY, SETTINGS[HUGE_METHOD_LIMIT_KEY]):
        pipeline.catch_up()
        tasks = (
            partial(producers[origin], lookups, f"{folder}/{origin}", run_time)
            for origin in origins
        )
        storage.run_in_parallel(tables.spark, *tasks)
        batches = (
            batch
            for origin in ORIGINS
            for batch in Journal(tables.spark, f"{folder}/{origin}").batches()
        )
        if landing_folders := [
            path
            for batch in batches
            if storage.exists(tables.spark, path := batch.file_folder("files"))
        ]:
            loading.import_landing(
                visible_files(tables.spark, *landing_folders), pipeline.imports.folder
            )
        pipeline.catch_up()

    stored_notices = (
        pipeline.changes().select("posting_id", "provenance.origin").distinct()
    )
    counts = _sum_by_key(
        "origin",
        pipeline.record_counts().selectExpr(
            "origin", "records AS read", "IF(status = 'valid', 0, records) AS invalid"
        ),
        stored_notices.selectExpr("origin", "1 AS stored"),
        stored_notices.join(pipeline.documents(), "posting_id", "left_semi").selectExpr(
            "origin", "1 AS exported"
        ),
    )
    report = counts.selectExpr(
        "origin", "read", "invalid", "read - invalid - stored AS repeated", "exported"
    )
    with Journal(tables.spark, folder).new_batch() as batch:
        return batch.write("report", report)


class Pipeline:
    """Coordinates the import, store and export stages under one root folder."""

    def __init__(
        self, profiles: DataFrame, folder: str, versioning: storing.Versioning
    ):
        self.profiles = profiles
        self.folder = folder
        self.versioning = versioning
        self.imports = Journal(profiles.sparkSession, f"{folder}/import")
        self.store = Tables(profiles.sparkSession, None, f"{folder}/store")
        self.exports = Journal(profiles.sparkSession, f"{folder}/export")

    def catch_up(self) -> None:
        self._export_changes()
        self.store = storing.upsert_imported(self.imports, self.store, self.versioning)
        self._export_changes()

    def record_counts(self) -> DataFrame:
        return self.store.journal.read_all(
            "record_counts", storing.RECORD_COUNTS_SCHEMA
        )

    def changes(self, after: int = 0) -> DataFrame:
        return self.store.journal.read_all("changes", storing.CHANGES_SCHEMA, after)

    def documents(self) -> DataFrame:
        return self.exports.read_all("documents", DELIVERED_DOCUMENTS_SCHEMA)

    def _export_changes(self) -> None:
        last_exported_batch = self.exports.last_number()
        last_stored_batch = self.store.journal.last_number()
        if last_exported_batch < last_stored_batch:
            with self.exports.new_batch(last_stored_batch) as batch:
                self._export(self.changes(after=last_exported_batch), batch)

    def _export(self, changes: DataFrame, batch: Batch) -> None:
        # Use the latest landing time instead of wall-clock time so that retries produce the same file names.
        landed_at = changes.agg(F.max("modified")).first()[0]
        if landed_at is None:
            return
        notices_to_export = filter_by_keys(
            self.store.notices.tender.filter(IS_DELIVERABLE),
            changes.select("posting_id"),
        )
        feed = build_feed(
            select_without_orphans(self.store.notices, notices_to_export), self.profiles
        )
        documents = storage.materialize(feed_to_json(feed))
        # The path prefix before the file number depends only on the source, so compute it once per source.
        source_routes = route_documents(
            documents.select("script_name").distinct(), self.profiles, landed_at
        )
        base_name = stamped_name(landed_at)
        path_prefix = F.coalesce(
            build_delivery_path("feed", "route", base_name),
            F.concat(F.lit("withheld/"), base_name),
        )
        source_prefixes = broadcast_if_result_small(
            source_routes.select("script_name", path_prefix.alias("stem"))
        )
        batched_documents = assign_batches(
            skew_safe_join(documents, source_prefixes, ["script_name"]),
            DOCUMENT_SORT_COLUMNS,
            EXPORT_FILE_SIZE,
        )
        documents_with_path = batched_documents.withColumn(
            "path", append_file_number(F.col("stem"), f"{batch.number}-")
        )
        write_presorted_files(
            documents_with_path.withColumnRenamed("document", "content"),
            self.folder,
            JSON_ARRAY.framing,
        )
        batch.write(
            "documents", documents_with_path.select(*DELIVERED_DOCUMENTS_SCHEMA.names)
        )


def _sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, group by ``key`` and sum all other columns."""
    combined_df = union_sources(*dfs)
    return combined_df.groupBy(key).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in combined_df.columns
            if name != key
        )
    )
