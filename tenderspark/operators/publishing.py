"""Select the stored notices and child rows that can be exported to customers."""

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.arrays import count_entries, names_of_true_conditions
from tenderspark.functions.dates import timestamp_literal
from tenderspark.operators.joins import broadcast_if_result_small, filter_by_keys
from tenderspark.operators.nesting import count_children
from tenderspark.sources.tables import NoticeTables

IS_EXPORTABLE = "is_published AND NOT lower(completed_steps) <=> 'deleted'"

REQUIRED_FIELDS = ("notice_title", "local_title", "publish_date")
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
IS_COMPLETE_ATTACHMENT = "external_url IS NOT NULL AND file_description IS NOT NULL"
IS_COMPLETE_LOT = "lot_title IS NOT NULL AND lot_title <> ''"
WEIGHTED_CRITERIA = "filter(tender_criteria, each -> each.tender_criteria_weight > 0)"


def select_exportable(
    tender: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    sources: Collection[str] | None = None,
) -> DataFrame:
    """Return published, non-deleted notices, optionally filtered by source and an inclusive ``update_date`` range."""
    exportable = tender.filter(IS_EXPORTABLE)
    if start is not None:
        exportable = exportable.filter(F.col("update_date") >= timestamp_literal(start))
    if end is not None:
        exportable = exportable.filter(F.col("update_date") <= timestamp_literal(end))
    if sources is not None:
        exportable = exportable.filter(F.col("script_name").isin(*sources))
    return exportable


def select_with_children(tables: NoticeTables, tender: DataFrame) -> NoticeTables:
    """Return the given notices with each child table filtered to their ``posting_id`` values."""
    notice_ids = broadcast_if_result_small(tender.select("posting_id"))
    child_tables = {
        name: df.join(notice_ids, "posting_id", "left_semi").selectExpr(*df.columns)
        for name, df in tables.items()
        if name != "tender"
    }
    return NoticeTables(tender, **child_tables)


def select_without_orphans(tables: NoticeTables, tender: DataFrame) -> NoticeTables:
    """Filter like :func:`select_with_children`, but match awards on ``lot_id`` so that no orphan rows remain."""
    selected_tables = select_with_children(tables, tender)
    awards = filter_by_keys(
        tables.award_details, selected_tables.lot_details.select("lot_id")
    )
    return replace(selected_tables, award_details=awards)


def filter_complete_records(tables: NoticeTables) -> NoticeTables:
    """Keep only complete notices and their complete child rows."""
    complete_notices = tables.tender.filter(IS_COMPLETE).withColumn(
        "tender_criteria", F.expr(WEIGHTED_CRITERIA)
    )
    filtered_tables = replace(
        tables,
        lot_details=tables.lot_details.filter(IS_COMPLETE_LOT),
        attachments=tables.attachments.filter(IS_COMPLETE_ATTACHMENT),
    )
    return select_without_orphans(filtered_tables, complete_notices)


def completeness_report(tables: NoticeTables) -> DataFrame:
    """Report each notice's missing required fields and its kept and dropped counts per child type."""
    valid_criteria_count = count_entries(F.expr(WEIGHTED_CRITERIA))
    notices = tables.tender.select(
        "posting_id",
        F.expr(IS_COMPLETE).alias("is_complete"),
        F.array_join(
            names_of_true_conditions(
                {name: F.isnull(name) for name in REQUIRED_FIELDS}
            ),
            ",",
        ).alias("missing"),
        valid_criteria_count.alias("criteria_kept"),
        (count_entries("tender_criteria") - valid_criteria_count).alias(
            "criteria_dropped"
        ),
    )
    child_tables = {
        "attachments_kept": tables.attachments.filter(IS_COMPLETE_ATTACHMENT),
        "attachments_dropped": tables.attachments.filter(
            f"NOT ({IS_COMPLETE_ATTACHMENT})"
        ),
        "lots_kept": tables.lot_details.filter(IS_COMPLETE_LOT),
        "lots_dropped": tables.lot_details.filter(f"NOT ({IS_COMPLETE_LOT})"),
    }
    return count_children(notices, child_tables).select(
        "posting_id",
        "is_complete",
        "missing",
        *child_tables,
        "criteria_kept",
        "criteria_dropped",
    )


def unpublish_invalid(tender: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Set ``is_published`` to false for notices whose ``posting_id`` is in ``invalid_df``. Nothing else changes."""
    invalid_ids = broadcast_if_result_small(
        invalid_df.select("posting_id")
        .distinct()
        .withColumn("_is_invalid", F.lit(True))
    )
    return (
        tender.join(invalid_ids, "posting_id", "left")
        .withColumn("is_published", F.expr("IF(_is_invalid, false, is_published)"))
        .selectExpr(*tender.columns)
    )
