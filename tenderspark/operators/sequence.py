"""Skew-safe row numbers, running totals and batches within groups.

A window function processes each group in a single task, and one source or crawl run may hold a third
of all rows. Skewed groups are range-partitioned into slices. Running totals are computed per slice
and then offset by the totals of the preceding slices.

``order_cols`` must uniquely identify the rows within a group. The input is evaluated more than once,
so call :func:`tenderspark.storage.materialize` on expensive inputs first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderspark.operators.projection import with_computed
from tenderspark.storage import materialize

SLICE_ROWS = 5_000
MAX_SLICES = 20_000
# More slices per shuffle partition than this would not improve load balancing.
SLICES_PER_PARTITION = 32
# Slicing is only worth the extra passes once a group would fill this many slices.
HOT_SLICES = 10

MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weights: Mapping[str, Column],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add a per-group running total column for each entry in ``weights``. Weights must be non-null."""
    weighted = df.withColumns(dict(weights))
    slice_size = _rows_per_slice(df, group_cols, slice_rows)
    if slice_size is None:
        return _with_cumulative_sums(weighted, group_cols, order_cols, list(weights))

    # Sample slice boundaries by hash to space them evenly regardless of the key distribution.
    boundaries = df.filter(
        F.pmod(F.xxhash64(*group_cols, *order_cols), slice_size) == 0
    )
    sliced = _assign_slices(weighted, boundaries, group_cols, order_cols)
    slice_totals = (
        sliced.filter("_is_continued")
        .groupBy("_group", F.expr("_slice + 1 AS _slice"))
        .agg(*(F.sum(name).alias(f"_before_{name}") for name in weights))
    )
    # Safe to broadcast: at most one row per slice boundary.
    offsets = F.broadcast(
        _with_cumulative_sums(
            slice_totals,
            ["_group"],
            ["_slice"],
            [f"_before_{name}" for name in weights],
        )
    )
    return (
        _with_cumulative_sums(sliced, ["_group", "_slice"], order_cols, list(weights))
        .join(offsets, ["_group", "_slice"], "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_before_{name}") for name in weights}
        )
        .select(*weighted.columns)
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``."""
    return with_running_totals(
        df, group_cols, order_cols, {output_col: F.lit(1)}, slice_rows
    )


def partition_into_batches(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    batch_size: int,
    output_col: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Split each group into batches of ``batch_size`` rows, adding the 1-based batch number as ``output_col``.

    Each batch is contiguous and sorted within one partition, ready to be written. Only the keys are numbered
    up front, to align slice boundaries with batch boundaries, so the full rows are shuffled just once.
    """
    slice_size = _rows_per_slice(df, group_cols, slice_rows)
    if slice_size is None:
        numbered_rows = df.withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
        return numbered_rows.withColumn(
            output_col, get_batch_number("_place", batch_size)
        ).drop("_place")

    slice_size += -slice_size % batch_size
    numbered_keys = with_row_numbers(
        materialize(df.select(*group_cols, *order_cols)),
        group_cols,
        order_cols,
        "_place",
        slice_rows,
    )
    boundaries = materialize(
        numbered_keys.filter(f"_place > 1 AND (_place - 1) % {slice_size} = 0")
    )
    offsets = _assign_slices(boundaries, boundaries, group_cols, order_cols).selectExpr(
        "_group", "_slice", "_place - 1 AS _before"
    )
    # Duplicate sort keys could overflow a slice, causing two tasks to write the same batch.
    checked_row_number = f"IF(_place <= {slice_size}, _place, raise_error('the order does not tell the rows apart'))"
    return (
        _assign_slices(df, boundaries, group_cols, order_cols)
        .join(F.broadcast(offsets), ["_group", "_slice"], "left")
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy("_group", "_slice").orderBy(*order_cols)
            ),
        )
        .select(
            *df.columns,
            get_batch_number(
                f"zeroifnull(_before) + {checked_row_number}", batch_size
            ).alias(output_col),
        )
    )


def get_batch_number(row_number: str, batch_size: int) -> Column:
    """Return the 1-based batch number for a row number, given ``batch_size`` rows per batch."""
    return F.expr(f"CAST(({row_number} - 1) DIV {batch_size} + 1 AS INT)")


def _with_cumulative_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns({name: F.sum(name).over(window) for name in sum_cols})


def _rows_per_slice(
    df: DataFrame, group_cols: Sequence[str], slice_rows: int
) -> int | None:
    """Return a slice size that keeps the slice count within :data:`MAX_SLICES`, or ``None`` if no group needs slicing."""
    max_group_size, total_rows = (
        df.groupBy(*group_cols).count().agg(F.max("count"), F.sum("count")).first()
    )
    if max_group_size is None or max_group_size <= HOT_SLICES * slice_rows:
        return None
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        slice_rows, total_rows // min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    )


def _assign_slices(
    df: DataFrame,
    boundaries: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``_group``, ``_slice`` and ``_is_continued``, which is true if the group extends into the next slice.

    The slice index is the number of ``boundaries`` that sort at or before the row. The boundaries are limited by
    :data:`MAX_SLICES` and embedded as a literal binary search tree. Each tree level is a separate projection
    so that Spark can use code generation; a loop inside one expression would be interpreted.
    """
    sort_key = F.struct(*group_cols, *order_cols)
    boundary_keys = boundaries.agg(F.sort_array(F.collect_list(sort_key)).alias("keys"))
    json_keys = boundary_keys.select(
        F.transform("keys", lambda key: F.to_json(key, MICROSECOND_TIMESTAMP_OPTIONS))
    ).first()[0]

    def parse_boundaries(keys: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(keys)}]"),
            boundary_keys.schema["keys"].dataType,
            MICROSECOND_TIMESTAMP_OPTIONS,
        )

    search_df = df.withColumns({"_sort_key": sort_key, "_node": F.lit(0)})
    for step in (1 << bit for bit in reversed(range(len(json_keys).bit_length()))):
        is_right_branch = F.get(
            parse_boundaries(json_keys[step - 1 :: 2 * step]), "_node"
        ) <= F.col("_sort_key")
        search_df = search_df.withColumn(
            "_node", F.col("_node") * 2 + F.when(is_right_branch, 1).otherwise(0)
        )
    is_continued = " AND ".join(
        ["_next IS NOT NULL", *(f"_next.{name} <=> {name}" for name in group_cols)]
    )
    return (
        with_computed(search_df, _group=F.struct(*group_cols), _slice=F.col("_node"))
        .withColumn("_next", F.get(parse_boundaries(json_keys), "_slice"))
        .withColumn("_is_continued", F.expr(is_continued))
        .drop("_sort_key", "_node", "_next")
    )
