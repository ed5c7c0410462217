"""Write to the notice store. Each job replaces its tables in one atomic batch, so readers never see partial writes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.functions.identity import NOTICE_KEY_COLUMNS
from tenderspark.jobs.loading import STAGED_RECORDS, import_landing
from tenderspark.operators import shredding
from tenderspark.operators.conform import union_sources
from tenderspark.operators.ids import with_new_ids
from tenderspark.operators.joins import broadcast_if_result_small
from tenderspark.operators.merge import MERGED_FIELDS, merge_notices
from tenderspark.operators.publishing import (
    filter_complete_records,
    select_without_orphans,
    select_exportable,
)
from tenderspark.operators.upsert import apply_changes, find_changes
from tenderspark.sinks.journal import Journal
from tenderspark.sources.inbox import Files, as_rows
from tenderspark.sources.landing import RECORD_ORIGIN, parse_valid_notices
from tenderspark.sources.lookup_files import read_lookups
from tenderspark.sources.tables import NoticeTables, Tables
from tenderspark.storage import materialize

DROPPED_ROWS_SCHEMA = schemas.record(
    (schemas.STRING, "table_name"), (schemas.BIGINT, "kept dropped")
)
MERGED_IMPORTS_SCHEMA = schemas.record((schemas.INT, "last_import"))
RECORD_COUNTS_SCHEMA = schemas.record(
    (schemas.STRING, "script_name origin status"), (schemas.BIGINT, "records")
)
CHANGES_SCHEMA = schemas.concat_schemas(
    schemas.record(
        (schemas.BIGINT, "posting_id stored_id"), (schemas.TIMESTAMP, "modified")
    ),
    schemas.PROVENANCE,
)


@dataclass(frozen=True)
class Versioning:
    """The columns that identify a notice, order its versions and provide its modification timestamp."""

    identity: Sequence[str]
    order: Sequence[str]
    time: str


LANDED_VERSIONING = Versioning(NOTICE_KEY_COLUMNS, RECORD_ORIGIN, "modified")
# Landing files generated by this library are written long after their notices arrive, and in a different order.
PRODUCED_VERSIONING = Versioning(["identifier"], ["provenance"], "provenance.received")


def store_shredded(notices_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Assign stable ids to landed notices, then write and return them as thirteen normalized tables."""
    with_ids_df = with_new_ids(
        materialize(notices_df), ["file_id", "position"], "posting_id"
    )
    with Journal(notices_df.sparkSession, folder).new_batch() as batch:
        return batch.write_all(shredding.shred_notices(with_ids_df))


def read_shredded(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the latest tables written to ``folder`` by :func:`store_shredded`."""
    journal = Journal(spark, folder)
    tender_schema = schemas.concat_schemas(
        schemas.select_fields(STAGED_RECORDS, *RECORD_ORIGIN),
        shredding.table_schema("tender"),
    )
    child_schemas = {
        name: shredding.table_schema(name)
        for name in (*shredding.NOTICE_LISTS, *shredding.LOT_LISTS)
    }
    return {
        name: journal.read_latest(name, schema)
        for name, schema in {"tender": tender_schema, **child_schemas}.items()
    }


def merge_landed(files: Files, tender_df: DataFrame, folder: str) -> DataFrame:
    """Merge the titles and dates of newly landed notices into a copy of ``tender_df``, then write and return it.

    Files are first staged in ``<folder>/import``, where invalid records and corrupt files are quarantined.
    Later runs start from the copy saved in ``folder`` and read only the imports not yet merged.
    """
    import_landing(files, f"{folder}/import")
    import_journal = Journal(tender_df.sparkSession, f"{folder}/import")
    journal = Journal(tender_df.sparkSession, folder)
    current_df = (
        journal.read_latest("tender", schemas.TENDER)
        if journal.batches()
        else tender_df
    )
    landed_df = parse_valid_notices(
        import_journal.read_all(
            "records", STAGED_RECORDS, _read_import_watermark(journal)
        ),
        MERGED_FIELDS,
    )
    with journal.new_batch() as batch:
        return batch.write_all(
            {
                "tender": merge_notices(current_df, landed_df),
                "merged": _build_import_watermark(import_journal),
            }
        )["tender"]


def import_and_upsert(files: Files, tables: Tables) -> Tables:
    """Upsert valid notices and their child rows from new files, and return the refreshed store.

    Files are first staged in the store's ``import`` folder, where invalid records and corrupt files are quarantined.
    """
    import_journal = Journal(tables.spark, f"{tables.journal.folder}/import")
    import_landing(files, import_journal.folder)
    return upsert_imported(import_journal, tables)


def upsert_imported(
    import_journal: Journal, tables: Tables, versioning: Versioning = LANDED_VERSIONING
) -> Tables:
    """Upsert records imported after the store's watermark into all five tables in a single commit.

    The same commit appends the upserted notices to ``changes`` and the input counts to ``record_counts``.
    """
    watermark = _read_import_watermark(tables.journal)
    if watermark == import_journal.last_number():
        return tables
    records_df = import_journal.read_all("records", STAGED_RECORDS, watermark)
    # Extracting the JSON keys parses each record again, and they are only needed to update existing notices.
    json_keys = (
        F.lit(None).cast("array<string>")
        if tables.notices.tender.isEmpty()
        else F.json_object_keys("json_text")
    )
    with_json_keys_df = records_df.withColumn("given", json_keys)
    landed_df = parse_valid_notices(
        with_json_keys_df,
        schemas.concat_schemas(schemas.NOTICE, schemas.PROVENANCE),
        "given",
    )
    timestamped_df = landed_df.withColumn("modified", F.col(versioning.time))
    changes_df = find_changes(
        tables.notices.tender, timestamped_df, versioning.identity, versioning.order
    )
    source_struct = F.from_json(
        "json_text", "script_name string, provenance struct<origin: string>"
    ).alias("source")
    grouped_records = records_df.select("status", source_struct).groupBy(
        "source.script_name", "source.provenance.origin", "status"
    )
    metadata_tables = {
        "changes": changes_df.select(*CHANGES_SCHEMA.names),
        "record_counts": grouped_records.agg(F.count("*").alias("records")),
        "merged": _build_import_watermark(import_journal),
    }
    with tables.change() as batch:
        batch.write_all(
            dict(apply_changes(tables.notices, changes_df).items()) | metadata_tables
        )
    return tables.refreshed()


def upload_lookups(files: Files, tables: Tables) -> Tables:
    """Store the latest version of each uploaded lookup, replacing any existing lookup with the same name."""
    uploaded_df = materialize(read_lookups(as_rows(files)).to(schemas.LOOKUPS))
    lookup_names_df = broadcast_if_result_small(
        uploaded_df.select("lookup_name").distinct()
    )
    with tables.change() as batch:
        batch.write(
            "lookups",
            uploaded_df.unionByName(
                tables.read("lookups").join(lookup_names_df, "lookup_name", "left_anti")
            ),
        )
    return tables.refreshed()


def _build_import_watermark(import_journal: Journal) -> DataFrame:
    return import_journal.spark.range(1, numPartitions=1).selectExpr(
        f"{import_journal.last_number()} AS last_import"
    )


def _read_import_watermark(journal: Journal) -> int:
    return max(
        (
            row.last_import
            for row in journal.read_latest("merged", MERGED_IMPORTS_SCHEMA).collect()
        ),
        default=0,
    )


def store_complete(tables: NoticeTables, folder: str) -> NoticeTables:
    """Write and return only complete notices and their complete child rows."""
    with Journal(tables.tender.sparkSession, folder).new_batch() as batch:
        return NoticeTables(
            **batch.write_all(dict(filter_complete_records(tables).items()))
        )


def store_publishable(tables: NoticeTables, folder: str) -> NoticeTables:
    """Write and return only exportable notices and their child rows. Count excluded rows in ``dropped_rows``."""
    publishable_tables = select_without_orphans(
        tables, select_exportable(tables.tender)
    )
    with Journal(tables.tender.sparkSession, folder).new_batch() as batch:
        written_tables = batch.write_all(dict(publishable_tables.items()))
        batch.write("dropped_rows", _count_dropped(tables, written_tables))
    return NoticeTables(**written_tables)


def _count_dropped(
    tables: NoticeTables, filtered_tables: Mapping[str, DataFrame]
) -> DataFrame:
    def count_rows(name: str, df: DataFrame) -> DataFrame:
        deltas_df = df.selectExpr("0 AS kept", "1 AS dropped").union(
            filtered_tables[name].selectExpr("1", "-1")
        )
        return deltas_df.selectExpr(
            f"'{name}' AS table_name", "sum(kept) AS kept", "sum(dropped) AS dropped"
        )

    return union_sources(*(count_rows(name, df) for name, df in tables.items())).fillna(
        0
    )
