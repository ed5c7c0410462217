"""Enrich notices with the lots extracted from their attached documents."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import codes, schemas
from tenderspark.operators.joins import broadcast_if_result_small
from tenderspark.sources.tables import NoticeTables
from tenderspark.storage import materialize

# Headers for the fields that only lots from attachments have, in ascending order of precedence.
DETAIL_HEADERS = {
    "lot_description": ("Full Wording", "Long Description"),
    "contract_duration": ("Contract Period",),
}
LOT_ORIGINS = schemas.record(
    (schemas.STRING, "lot_id attachment_id"), (schemas.BIGINT, "doc_id")
)


def find_new_document_lots(
    tables: NoticeTables, links_df: DataFrame, lots_df: DataFrame
) -> DataFrame:
    """Return the lots of each linked ``(attachment_id, doc_id)`` that are not yet stored for the attachment's notice.

    Lot IDs are derived from the attachment, document and lot number. They are deterministic and sort after regular IDs.
    """
    attachments_df = tables.attachments.selectExpr(
        "id AS attachment_id", "posting_id"
    ).join(links_df, "attachment_id")
    notices_df = tables.tender.selectExpr(
        "posting_id", f"notice_type <=> {codes.AMENDMENT} AS lot_is_canceled"
    )
    return materialize(
        attachments_df.join(notices_df, "posting_id")
        .join(lots_df, "doc_id")
        .withColumn(
            "lot_id",
            F.format_string("~%s %d-%09d", "attachment_id", "doc_id", "lot_number"),
        )
        .join(tables.lot_details, "lot_id", "left_anti")
    )


def attach_lots(tables: NoticeTables, new_lots_df: DataFrame) -> NoticeTables:
    """Append lots to their notices. If a notice had only a default lot, remove it and clear ``is_lot_default``."""
    affected_ids_df = broadcast_if_result_small(
        new_lots_df.select("posting_id").distinct().withColumn("_gains", F.lit(True))
    )
    notices_df = tables.tender.join(affected_ids_df, "posting_id", "left")
    default_lot_notices_df = broadcast_if_result_small(
        notices_df.filter("_gains AND is_lot_default").select("posting_id")
    )
    retained_lots_df = tables.lot_details.join(
        default_lot_notices_df, "posting_id", "left_anti"
    )
    return replace(
        tables,
        tender=notices_df.withColumn(
            "is_lot_default", F.expr("IF(_gains, false, is_lot_default)")
        ).to(schemas.TENDER),
        lot_details=new_lots_df.to(schemas.LOT_DETAILS).unionByName(retained_lots_df),
    )
