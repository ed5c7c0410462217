"""Use audit re-crawls to find and backfill notices that are on a portal but missing from the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderspark import schemas
from tenderspark.jobs.capturing import FEED_FIELDS, backfill_notices
from tenderspark.jobs.loading import import_audit
from tenderspark.operators import audit
from tenderspark.plans import RUN_TIME
from tenderspark.plans.landing import read_validated_records
from tenderspark.sources.json_files import build_audit_rows, read_json_records
from tenderspark.sources.landing import parse_valid_notices
from tenderspark.sources.tables import Tables
from tenderspark.storage import scratch_folder

AUDITED_SINCE = date(2024, 4, 26)


def import_audit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all re-crawl files and return the audit table."""
    return import_audit(
        Tables(spark, folder).inbox("audit"), scratch_folder(spark, "audit"), RUN_TIME
    )


def find_missing_notices(
    spark: SparkSession,
    folder: str,
    since: date = AUDITED_SINCE,
    source_prefix: str = "",
) -> DataFrame:
    """Return the audit rows whose notices were never loaded."""
    tables = Tables(spark, folder)
    return audit.find_missing_notices(
        _read_audit_rows(tables), tables.read("tender"), since, source_prefix
    )


def backfill_missing_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing notices from their scraped rows."""
    tables = Tables(spark, folder)
    missing_notices = find_missing_notices(spark, folder)
    output_folder = scratch_folder(spark, "backfill")
    backfilled = backfill_notices(
        tables.listing(),
        missing_notices,
        tables.profiles,
        tables.lookups,
        output_folder,
        RUN_TIME,
    )
    return backfilled.drop("notice_type", "crawled_at", *FEED_FIELDS)


def portal_reconciliation(
    spark: SparkSession, folder: str, since: date = AUDITED_SINCE
) -> DataFrame:
    """Reconcile each portal's notice counts across the pipeline stages, from listing to audit."""
    tables = Tables(spark, folder)
    landed = parse_valid_notices(
        read_validated_records(tables),
        schemas.select_fields(schemas.NOTICE, "script_name"),
    )
    return audit.reconcile_portals(
        tables.listing(), landed, tables.read("tender"), _read_audit_rows(tables), since
    )


def _read_audit_rows(tables: Tables) -> DataFrame:
    return build_audit_rows(read_json_records(tables.inbox("audit")), RUN_TIME)
