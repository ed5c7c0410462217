"""Nest child tables into their parent notices.

Each child table is aggregated before it is joined, to avoid join fan-out across child tables.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.functions.arrays import coalesce_to_empty
from tenderspark.sources.tables import NoticeTables


def collect_in_stored_order(child_df: DataFrame, element: Column) -> Column:
    """Return an aggregate that collects ``element`` into an array, ordered by the child table's first column."""
    return F.sort_array(
        F.collect_list(F.struct(child_df.columns[0], element.alias("entry")))
    )["entry"]


def nest_children(
    parent_df: DataFrame,
    child_df: DataFrame,
    join_keys: Sequence[str],
    output_col: str,
    element: Column | None = None,
) -> DataFrame:
    """Add the array ``output_col`` with one ``element`` (default: the whole row) per child, or empty if there are none."""
    elements = collect_in_stored_order(
        child_df, F.struct("*") if element is None else element
    )
    aggregated = child_df.groupBy(*join_keys).agg(elements.alias(output_col))
    return parent_df.join(aggregated, list(join_keys), "left").withColumn(
        output_col, coalesce_to_empty(output_col)
    )


def count_children(
    parent_df: DataFrame,
    child_tables: Mapping[str, DataFrame],
    join_key: str = "posting_id",
) -> DataFrame:
    """Add one column per child table with each parent's row count. All counts share a single shuffle."""
    tagged = reduce(
        DataFrame.union,
        (
            df.selectExpr(join_key, f"'{name}' AS _table")
            for name, df in child_tables.items()
        ),
    )
    counts = tagged.groupBy(join_key).agg(
        *(F.expr(f"count_if(_table = '{name}') AS _{name}") for name in child_tables)
    )
    return parent_df.join(counts, join_key, "left").selectExpr(
        *parent_df.columns,
        *(f"CAST(coalesce(_{name}, 0) AS INT) AS {name}" for name in child_tables),
    )


def nest_notices(tables: NoticeTables) -> DataFrame:
    """Return each stored notice with its child rows nested. Awards without a matching lot and notice are dropped."""
    lots = nest_children(
        tables.lot_details,
        tables.award_details,
        ["lot_id", "posting_id"],
        "award_details",
    )
    notices = tables.tender.withColumns(
        {
            name: F.expr(f"transform({name}, each -> struct(each AS {field}))")
            for name, field in schemas.VALUE_LISTS.items()
        }
    )
    child_tables = {
        "lot_details": lots.withColumns(
            {name: coalesce_to_empty(name) for name in ("lot_cpvs", "lot_criteria")}
        ),
        "customer_details": tables.customer_details,
        "attachments": tables.attachments,
    }
    for name, child_df in child_tables.items():
        notices = nest_children(notices, child_df, ["posting_id"], name)
    array_cols = ("cpvs", "custom_tags", "tender_criteria", *schemas.VALUE_LISTS)
    return notices.withColumns(
        {name: coalesce_to_empty(name) for name in array_cols}
    ).selectExpr(*schemas.NOTICE.names)
