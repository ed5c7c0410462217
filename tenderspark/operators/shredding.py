"""Flatten nested notices into thirteen tables, and reassemble those into the notice store's tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderspark import schemas
from tenderspark.operators.ids import with_new_ids
from tenderspark.operators.nesting import nest_children
from tenderspark.sources.tables import NoticeTables

NOTICE_LISTS = [
    name
    for name in schemas.NOTICE.names
    if name not in schemas.scalar_fields(schemas.NOTICE).names
]
LOT_LISTS = ["award_details", "lot_cpvs", "lot_criteria"]

# Child IDs are derived from the parent ID and array position so that they are deterministic.
LOT_ID = "format_string('%d-%06d', posting_id, {place})"
CHILD_IDS = {
    "attachments": {"id": "format_string('%d-%06d', posting_id, ord)"},
    "lot_details": {"lot_id": LOT_ID.format(place="ord")},
    "award_details": {"id": "format_string('%s-%06d', lot_id, ord)"},
}


def _entry_schema(table_name: str) -> StructType:
    parent_schema = schemas.NESTED_LOT if table_name in LOT_LISTS else schemas.NOTICE
    return schemas.scalar_fields(parent_schema[table_name].dataType.elementType)


def table_schema(table_name: str) -> StructType:
    """Return the schema of a flattened table. Child tables start with ``ord``, the row's 1-based array position."""
    if table_name == "tender":
        return schemas.scalar_fields(schemas.NOTICE)
    key_schema = schemas.record(
        (schemas.INT, "ord"),
        (schemas.BIGINT, "posting_id"),
        (schemas.STRING, "lot_id" if table_name in LOT_LISTS else ""),
    )
    return schemas.concat_schemas(
        key_schema,
        StructType(
            [
                field
                for field in _entry_schema(table_name)
                if field.name not in key_schema.names
            ]
        ),
    )


def shred_notices(notices: DataFrame) -> dict[str, DataFrame]:
    """Split notices into a ``tender`` table of scalar columns and one child table per notice or lot array.

    The notices must have unique values in ``posting_id``.
    """
    lots = notices.selectExpr(
        "posting_id", "posexplode(lot_details) AS (place, lot)"
    ).selectExpr(
        "posting_id",
        LOT_ID.format(place="place + 1") + " AS lot_id",
        *(f"lot.{name}" for name in LOT_LISTS),
    )
    tables = {
        "tender": notices.drop(*NOTICE_LISTS),
        **{name: _child_table(notices, name, ["posting_id"]) for name in NOTICE_LISTS},
        **{
            name: _child_table(lots, name, ["posting_id", "lot_id"])
            for name in LOT_LISTS
        },
    }
    return tables | {
        "customer_details": with_new_ids(
            tables["customer_details"], ["posting_id", "ord"], "address_id"
        )
    }


def _child_table(
    parent_df: DataFrame, table_name: str, foreign_keys: list[str]
) -> DataFrame:
    key_exprs = {name: name for name in ("ord", *foreign_keys)} | CHILD_IDS.get(
        table_name, {}
    )
    return (
        parent_df.selectExpr(
            *foreign_keys, f"posexplode({table_name}) AS (place, entry)"
        )
        .withColumn("ord", F.expr("place + 1"))
        .selectExpr(
            *(
                f"{key_exprs.get(name, 'entry.' + name)} AS {name}"
                for name in table_schema(table_name).names
            )
        )
    )


def assemble_notice_tables(flat_tables: Mapping[str, DataFrame]) -> NoticeTables:
    """Nest the eight tables of simple array elements back into notices and lots to match the notice store's schema."""

    def nest_arrays(
        parent_df: DataFrame, join_key: str, table_names: list[str]
    ) -> DataFrame:
        for table_name in table_names:
            if table_name not in NoticeTables.names():
                fields = ", ".join(_entry_schema(table_name).names)
                element = F.expr(
                    fields if table_name in schemas.VALUE_LISTS else f"struct({fields})"
                )
                parent_df = nest_children(
                    parent_df, flat_tables[table_name], [join_key], table_name, element
                )
        return parent_df

    lots = flat_tables["lot_details"]
    return NoticeTables(
        tender=nest_arrays(flat_tables["tender"], "posting_id", NOTICE_LISTS),
        customer_details=flat_tables["customer_details"],
        lot_details=nest_arrays(lots, "lot_id", LOT_LISTS).selectExpr(
            *lots.columns, "lot_cpvs", "lot_criteria"
        ),
        award_details=flat_tables["award_details"],
        attachments=flat_tables["attachments"],
    )
