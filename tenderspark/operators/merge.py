"""Upsert landed notices into the notice table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.functions.identity import NOTICE_KEY_COLUMNS
from tenderspark.operators.ids import with_new_ids
from tenderspark.operators.joins import (
    broadcast_if_result_small,
    skew_safe_join,
    last_per_key,
)
from tenderspark.sources.landing import RECORD_ORIGIN
from tenderspark.storage import materialize

# The fields of a landed notice that have a matching column in the notice table.
MERGED_FIELDS = schemas.select_fields(schemas.NOTICE, *schemas.TENDER.names)
UPDATED_COLUMNS = ("local_title", "publish_date", "update_date")


def get_latest_updates(
    tender: DataFrame,
    landed: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the latest landed record per notice, skipping records that are not newer than the stored notice.

    ``stored_id`` is the ID of the latest stored notice with the same key. Value arrays are flattened to match ``tender``.
    """
    stored = tender.selectExpr(
        *key_cols, "posting_id AS stored_id", "update_date AS stored_at"
    )
    latest = last_per_key(landed, key_cols, order_cols).withColumn(
        "update_date", F.col("modified")
    )
    return materialize(
        skew_safe_join(latest, last_per_key(stored, key_cols, ["stored_id"]), key_cols)
        .filter("stored_at IS NULL OR stored_at < modified")
        .withColumns(
            {
                name: F.expr(f"{name}.{field}")
                for name, field in schemas.VALUE_LISTS.items()
            }
        )
    )


def merge_notices(tender: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the merged notice table with an ``action`` column: ``inserted``, ``updated`` or ``kept``.

    A record updates the latest stored notice with the same key only if it landed after that notice was
    last updated, so late or duplicate files never overwrite newer data.
    """
    changes = get_latest_updates(tender, landed, NOTICE_KEY_COLUMNS, RECORD_ORIGIN)
    inserts = with_new_ids(
        changes.filter("stored_id IS NULL"),
        ["file_id", "position"],
        "posting_id",
        taken=tender,
    )
    updates = changes.filter("stored_id IS NOT NULL").select(
        F.col("stored_id").alias("posting_id"), F.struct(*UPDATED_COLUMNS).alias("_new")
    )
    existing = tender.join(
        broadcast_if_result_small(updates), "posting_id", "left"
    ).withColumns(
        {
            name: F.expr(f"IF(_new IS NULL, {name}, _new.{name})")
            for name in UPDATED_COLUMNS
        }
    )
    columns = schemas.TENDER.names
    return existing.selectExpr(
        *columns, "IF(_new IS NULL, 'kept', 'updated') AS action"
    ).union(inserts.selectExpr(*columns, "'inserted' AS action"))
