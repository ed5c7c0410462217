"""Queries that ingest landed notice files into the store and deliver them to customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark.functions.dates import timestamp_literal
from tenderspark.jobs import chain, delivering, loading, storing
from tenderspark.operators.nesting import count_children, nest_children
from tenderspark.operators.projection import spread
from tenderspark.operators.shredding import LOT_LISTS, NOTICE_LISTS
from tenderspark.plans import EARLIER_RUN_TIME, RUN_TIME
from tenderspark.sources.exported import read_json_documents
from tenderspark.sources.landing import validate_landed_files, parse_valid_notices
from tenderspark.sources.tables import Tables
from tenderspark.storage import scratch_folder

IMPORT_OUTCOME_COLUMNS = (
    "file_id",
    "position",
    "file_name",
    "status",
    "errors",
    "is_posted",
)


def import_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import landed files and return the status of each record and each unreadable file."""
    files = Tables(spark, folder).inbox("notices")
    return loading.import_landing(files, scratch_folder(spark, "import")).select(
        *IMPORT_OUTCOME_COLUMNS
    )


def shred_landed_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Shred valid landed notices and return each notice's ID and row counts in the twelve child tables."""
    notices = parse_valid_notices(read_validated_records(Tables(spark, folder)))
    shredded = storing.store_shredded(notices, scratch_folder(spark, "shredded"))
    child_table_names = [
        *(name for name in NOTICE_LISTS if name != "lot_details"),
        "lot_details",
        *LOT_LISTS,
    ]
    parents = shredded["tender"].select(
        "file_id", "position", "posting_id", "script_name", "local_title"
    )
    return count_children(parents, {name: shredded[name] for name in child_table_names})


def merge_landed_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed notices into the store and return every notice with its merge action."""
    tables = Tables(spark, folder)
    merged = storing.merge_landed(
        tables.inbox("notices"), tables.read("tender"), scratch_folder(spark, "merged")
    )
    return merged.selectExpr(
        "posting_id",
        "IF(action = 'inserted', NULL, posting_id) AS stored_id",
        *"script_name notice_no notice_type notice_url local_title publish_date update_date action".split(),
    )


def maintain_notice_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run three upserts (early files, remaining files, no-op rerun) and return all notices with child records."""
    initial_store = store = Tables(spark, folder, scratch_folder(spark, "store"))
    files = initial_store.inbox("notices")
    for batch in (
        files.filter(F.col("modified") < timestamp_literal(EARLIER_RUN_TIME)),
        files,
        files,
    ):
        store = storing.import_and_upsert(batch, store)

    tables = store.notices
    lots = nest_children(
        tables.lot_details,
        tables.award_details,
        ["lot_id"],
        "winners",
        F.col("bidder_name"),
    )
    existing_ids = initial_store.read("tender").selectExpr(
        "posting_id", "posting_id AS stored_id"
    )
    notices = tables.tender.join(existing_ids, "posting_id", "left")
    for name, child_rows, element in (
        ("buyer_names", tables.customer_details, F.col("org_name")),
        ("attachment_urls", tables.attachments, F.col("external_url")),
        ("lots", lots, F.struct("lot_title", "winners")),
    ):
        notices = nest_children(notices, child_rows, ["posting_id"], name, element)
    return notices.selectExpr(
        *"posting_id stored_id script_name notice_no notice_type notice_url local_title notice_title".split(),
        *"publish_date update_date is_published buyer_names attachment_urls".split(),
        "lots.lot_title AS lot_titles",
        "flatten(lots.winners) AS winners",
    )


def deliver_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the notice files and return each file with its destination folders."""
    tables = Tables(spark, folder)
    deliveries = delivering.deliver_files(
        tables.inbox("notices"), tables.profiles, scratch_folder(spark, "delivery")
    )
    return deliveries.drop("landed_on", "file_name", "is_delivered")


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily manifests of files with valid records, files with invalid records and failed files."""
    return delivering.write_manifests(
        read_validated_records(Tables(spark, folder)),
        scratch_folder(spark, "manifests"),
    )


def landing_to_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Run the landing-to-delivery pipeline and return landed, stored and delivered record counts per source."""
    tables = Tables(spark, folder)
    return chain.run_landing_to_delivery(
        tables.inbox("notices"), tables.profiles, scratch_folder(spark, "chain")
    )


def sources_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed documents built from saved pages, XML files, CSV dumps and bulletins, with provenance."""
    tables = Tables(spark, folder)
    output_dir = scratch_folder(spark, "sources")
    chain.run_sources_to_feed(tables, output_dir, RUN_TIME)
    pipeline = chain.Pipeline(tables.profiles, output_dir, storing.PRODUCED_VERSIONING)
    stored_notices = (
        pipeline.store.read("tender")
        .select("posting_id", "notice_no")
        .join(pipeline.changes(), "posting_id")
    )
    text_cols = "language localTitle title publicationDate submissionDeadline country htmlBody".split()
    schema = ", ".join(
        [
            "documentType int",
            *(f"{name} string" for name in ("identifier", "sourceName", *text_cols)),
        ]
    )
    delivered, withheld = (
        read_json_documents(spark, f"{output_dir}/{subdir}", schema)
        for subdir in ("feed", "withheld")
    )
    documents = delivered.union(withheld)
    return documents.join(
        stored_notices, F.expr("CAST(identifier AS BIGINT) = posting_id")
    ).select(
        "identifier",
        "provenance.origin",
        "provenance.input_id",
        "sourceName",
        "notice_no",
        "documentType",
        *text_cols,
    )


def read_validated_records(tables: Tables) -> DataFrame:
    return validate_landed_files(spread(tables.inbox("notices")))
