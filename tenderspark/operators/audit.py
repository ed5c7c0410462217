"""Reconcile loaded notices against independent re-crawls of the portals."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.dates import timestamp_literal
from tenderspark.functions.identity import extract_portal
from tenderspark.functions.text import cleaned
from tenderspark.operators.conform import union_sources
from tenderspark.operators.joins import skew_safe_join
from tenderspark.operators.publishing import IS_EXPORTABLE

PORTAL_NOTICE_KEY = ["portal", "notice_no"]
STAGES = ("listed", "landed", "stored", "exportable", "audited", "missing")


def check_audit_rows(
    audit: DataFrame, tender: DataFrame, since: date, source_prefix: str = ""
) -> DataFrame:
    """Add ``portal`` and ``is_missing`` to audit rows, keeping those with a notice number published from ``since`` on.

    A notice is missing if no stored notice with the same portal and number was updated on or after ``since``.
    ``source_prefix`` filters the audit by case-insensitive source name prefix.
    """
    start = timestamp_literal(datetime.combine(since, time.min))

    def select_recent_notices(rows: DataFrame, date_column: str) -> DataFrame:
        recent = rows.filter(F.col(date_column) >= start).filter(
            "script_name IS NOT NULL AND notice_no IS NOT NULL"
        )
        return recent.withColumn("portal", extract_portal("script_name"))

    audited = select_recent_notices(audit, "publish_date").filter(
        F.lower("script_name").startswith(source_prefix.lower())
    )
    loaded_keys = (
        select_recent_notices(tender, "update_date")
        .selectExpr(*PORTAL_NOTICE_KEY, "false AS is_missing")
        .distinct()
    )
    return skew_safe_join(audited, loaded_keys, PORTAL_NOTICE_KEY).fillna(
        True, ["is_missing"]
    )


def find_missing_notices(
    audit: DataFrame, tender: DataFrame, since: date, source_prefix: str = ""
) -> DataFrame:
    """Return the audit rows that :func:`check_audit_rows` flags as missing."""
    missing = check_audit_rows(audit, tender, since, source_prefix).filter("is_missing")
    return missing.select(
        "file_id", "position", *PORTAL_NOTICE_KEY, "notice_type", "method_name"
    )


def select_backfill(rows: DataFrame, missing: DataFrame) -> DataFrame:
    """Return the scraped rows for the missing notices, with ``notice_no`` cleaned."""
    keyed = rows.withColumns(
        {"portal": extract_portal("script_name"), "notice_no": cleaned("notice_no")}
    )
    missing_keys = missing.select(*PORTAL_NOTICE_KEY).distinct()
    return skew_safe_join(keyed, missing_keys, PORTAL_NOTICE_KEY, "left_semi").drop(
        "portal"
    )


def reconcile_portals(
    listed: DataFrame,
    landed: DataFrame,
    tender: DataFrame,
    audit: DataFrame,
    since: date,
) -> DataFrame:
    """Count notices per portal at each of the :data:`STAGES`, and compute the fraction of audited notices loaded."""
    stage_flags = union_sources(
        listed.selectExpr("script_name", "true AS listed"),
        landed.selectExpr("script_name", "true AS landed"),
        tender.selectExpr(
            "script_name", "true AS stored", f"{IS_EXPORTABLE} AS exportable"
        ),
        check_audit_rows(audit, tender, since).selectExpr(
            "script_name", "true AS audited", "is_missing AS missing"
        ),
    )
    return (
        stage_flags.filter("script_name IS NOT NULL")
        .groupBy(extract_portal("script_name").alias("portal"))
        .agg(*(F.count_if(stage).alias(stage) for stage in STAGES))
        .withColumn("coverage", F.expr("try_divide(audited - missing, audited)"))
    )
