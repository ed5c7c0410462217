"""Projection and partitioning helpers that control where and how often expensive per-row expressions run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName, struct_of
from tenderspark.operators.joins import broadcast_if_result_small, get_input_size_bytes

# Spark does not create file splits below this size, regardless of per-row processing cost.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
MIN_TASK_BYTES = 96 * 1024
# Above this limit, or when the input size is unknown, adaptive query execution sizes tasks by shuffle bytes.
MAX_TASKS = 10_000


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it,
    which would repeat the parsing. The optimiser cannot inline the output of a generator.
    """
    return rows.select("*", F.inline(F.array(struct_of(**columns))))


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input to parallelise expensive parsing. Large inputs already have enough splits."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = get_input_size_bytes(rows)
    num_tasks = min(parallelism, size_bytes // MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks, *partition_cols)
        if num_tasks > 1 and size_bytes < parallelism * SMALLEST_SPLIT_BYTES
        else rows
    )


def repartition_evenly(files: DataFrame) -> DataFrame:
    """Repartition one inbox folder's files like :func:`spread`, as they may be skewed into a few splits of a large table.

    Highly compressed files also expand to many times their size when read, so each task gets only about
    ``SMALLEST_SPLIT_BYTES`` of input. Larger inputs therefore increase task count rather than task size.
    """
    num_tasks = get_input_size_bytes(files) // SMALLEST_SPLIT_BYTES
    if num_tasks < files.sparkSession.sparkContext.defaultParallelism:
        return spread(files)
    return (
        files.repartition(num_tasks, "file_id")
        if num_tasks <= MAX_TASKS
        else files.hint("rebalance")
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows on a non-null key. For large inputs, only the keys and the few duplicate rows are shuffled."""
    if (
        get_input_size_bytes(rows)
        < rows.sparkSession.sparkContext.defaultParallelism * SMALLEST_SPLIT_BYTES
    ):
        return spread(rows, key).dropDuplicates([key])
    duplicate_keys = broadcast_if_result_small(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    return rows.join(duplicate_keys, key, "left_anti").union(
        rows.join(duplicate_keys, key, "left_semi").dropDuplicates([key])
    )


def explode_numbered(
    rows: DataFrame, key_cols: Sequence[str], array_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode an array, returning the key columns, a 1-based ``position`` and each element as ``output_col``."""
    # For an inner explode the optimiser infers a filter on the array, which would evaluate it two more times.
    exploded = rows.select(
        *key_cols, F.posexplode_outer(array_col).alias("position", output_col)
    )
    return exploded.filter("position IS NOT NULL").withColumn(
        "position", F.expr("position + 1")
    )


def explode_structs(
    rows: DataFrame, key_cols: Sequence[str], array_col: ColumnOrName
) -> DataFrame:
    """Explode an array of structs, returning the key columns and each struct's fields."""
    exploded = rows.select(*key_cols, F.explode_outer(array_col).alias("_entry"))
    return exploded.filter("_entry IS NOT NULL").select(*key_cols, "_entry.*")
