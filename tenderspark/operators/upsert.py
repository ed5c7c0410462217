"""Upsert landed notices, including their buyers, lots, awards and attachments, into the five notice tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.functions.identity import hash_columns
from tenderspark.operators.ids import with_new_ids
from tenderspark.operators.joins import broadcast_if_result_small
from tenderspark.operators.merge import get_latest_updates
from tenderspark.operators.sequence import with_row_numbers
from tenderspark.sources.landing import RECORD_ORIGIN
from tenderspark.sources.tables import NoticeTables

# Updates never overwrite preserved columns, and always overwrite replaced columns even if the record omits them.
PRESERVED_COLUMNS = ("posting_id", "is_published")
REPLACED_COLUMNS = ("notice_title", "update_date")


def find_changes(
    tender: DataFrame,
    landed: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the landed notices to upsert. Updates reuse the stored ``posting_id`` and inserts get a new one."""
    changes = get_latest_updates(tender, landed, key_cols, order_cols)
    inserts = with_new_ids(
        changes.filter("stored_id IS NULL"),
        ["file_id", "position"],
        "posting_id",
        taken=tender,
    )
    return (
        changes.filter("stored_id IS NOT NULL")
        .withColumn("posting_id", F.col("stored_id"))
        .unionByName(inserts)
    )


def to_notice_tables(changes: DataFrame, max_address_id: int) -> NoticeTables:
    """Split changed notices into the five tables and mark them published. Child rows get new IDs that sort in array order."""
    # Prefix child IDs with a hash of the notice ID and version to avoid collisions with stored rows, including orphans.
    notices = changes.withColumn(
        "version", F.left(hash_columns("posting_id", *RECORD_ORIGIN), F.lit(32))
    )

    def explode_children(
        parent_df: DataFrame, array_col: str, parent_id_col: str, child_id_col: str
    ) -> DataFrame:
        exploded = parent_df.select(
            "posting_id", F.col(parent_id_col).alias("parent"), F.posexplode(array_col)
        )
        key_exprs = {
            "posting_id": F.col("posting_id"),
            child_id_col: F.format_string("%s-%09d", "parent", "pos"),
        }
        element = (
            F.col("col").withField("lot_id", F.col("parent"))
            if parent_id_col == "lot_id"
            else F.col("col")
        )
        for field, value in key_exprs.items():
            element = element.withField(field, value)
        return exploded.select(element.alias("entry")).select("entry.*")

    lots = explode_children(notices, "lot_details", "version", "lot_id")
    buyers = with_row_numbers(
        explode_children(notices, "customer_details", "version", "place"),
        [],
        ["place"],
        "number",
    )
    tables = {
        "tender": notices.withColumn("is_published", F.lit(True)),
        "customer_details": buyers.withColumn(
            "address_id", F.col("number") + max_address_id
        ),
        "lot_details": lots,
        "award_details": explode_children(lots, "award_details", "lot_id", "id"),
        "attachments": explode_children(notices, "attachments", "version", "id"),
    }
    return NoticeTables(
        **{
            name: df.selectExpr(*schemas.TABLES[name].names)
            for name, df in tables.items()
        }
    )


def apply_changes(tables: NoticeTables, changes: DataFrame) -> NoticeTables:
    """Upsert the output of :func:`find_changes` into the tables, keeping one version of each notice.

    An update overwrites the columns listed in the record's ``given`` array and keeps the others. All of the
    notice's existing child rows are replaced, with awards matched through their lots.
    """
    new_tables = to_notice_tables(
        changes, tables.customer_details.agg(F.max("address_id")).first()[0] or 0
    )
    updated_notices = changes.filter("stored_id IS NOT NULL")
    updated_ids = broadcast_if_result_small(updated_notices.select("posting_id"))
    stale_lot_ids = broadcast_if_result_small(
        tables.lot_details.join(updated_ids, "posting_id", "left_semi").select("lot_id")
    )

    def build_merge_expr(name: str) -> str:
        should_update = (
            "_new IS NOT NULL"
            if name in REPLACED_COLUMNS
            else f"array_contains(_new.given, '{name}')"
        )
        return (
            name
            if name in PRESERVED_COLUMNS
            else f"IF({should_update}, _new.{name}, {name}) AS {name}"
        )

    def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
        return df.join(keys, keys.columns, "left_anti").selectExpr(*df.columns)

    updates = updated_notices.select(
        "posting_id", F.struct("given", *schemas.TENDER.names).alias("_new")
    )
    existing = tables.tender.join(
        broadcast_if_result_small(updates), "posting_id", "left"
    )
    return NoticeTables(
        tender=existing.selectExpr(*map(build_merge_expr, schemas.TENDER.names)).union(
            anti_join(new_tables.tender, updated_ids)
        ),
        customer_details=anti_join(tables.customer_details, updated_ids).union(
            new_tables.customer_details
        ),
        lot_details=anti_join(tables.lot_details, updated_ids).union(
            new_tables.lot_details
        ),
        award_details=anti_join(tables.award_details, stale_lot_ids).union(
            new_tables.award_details
        ),
        attachments=anti_join(tables.attachments, updated_ids).union(
            new_tables.attachments
        ),
    )
