"""Join helpers for size-checked broadcasts and lookups on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.storage import materialize

# Broadcast thresholds for input file size and estimated in-memory size, respectively.
BROADCAST_BYTES = 8 * 1024 * 1024
BROADCAST_ROW_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 48


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files. Spark reports unknown sizes as a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def broadcast_if_files_small(df: DataFrame) -> DataFrame:
    """Broadcast a filtered or aggregated DataFrame if its input files are small; otherwise return it unchanged."""
    return F.broadcast(df) if get_input_size_bytes(df) <= BROADCAST_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size from its row count and the byte length of its values."""
    row_size = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return df.select(F.sum(row_size)).first()[0] or 0


def broadcast_if_result_small(df: DataFrame) -> DataFrame:
    """Broadcast the DataFrame if it is known to be small; otherwise return it without a broadcast hint.

    A DataFrame with large input files is materialized before being measured, so the files are scanned only once.
    """
    if get_input_size_bytes(df) <= BROADCAST_BYTES:
        return F.broadcast(df)
    df = materialize(df)
    return F.broadcast(df) if estimate_size_bytes(df) <= BROADCAST_ROW_BYTES else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``. A small key set is broadcast to avoid a shuffle."""
    return df.join(
        broadcast_if_result_small(keys_df), keys_df.columns, "left_semi"
    ).selectExpr(*df.columns)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case for an aggregate joined on its own grouping columns. Packing the join keys
    into a struct forces that shuffle on the aggregate side.
    """
    packed_df = lookup_df.withColumn("_key", F.struct(*join_keys)).drop(*join_keys)
    return df.join(packed_df, F.struct(*join_keys) == F.col("_key"), how).drop("_key")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. Map-side aggregation keeps heavily duplicated keys from causing skew."""
    return _one_per_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, with nulls sorted first."""
    return _one_per_key(df, key_cols, order_by, F.max_by)


def _one_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    non_key_struct = F.expr(
        f"struct({', '.join(name for name in df.columns if name not in key_cols)})"
    )
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(non_key_struct, F.struct(*order_by)).alias("_row"))
        .select(*key_cols, "_row.*")
    )
