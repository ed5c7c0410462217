"""Generate unique, deterministic surrogate IDs."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.storage import materialize

ID_BITS = 63


def with_new_ids(
    df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    taken: DataFrame | None = None,
    bits: int = ID_BITS,
) -> DataFrame:
    """Add ``id_col`` with a unique, non-negative ID per row, avoiding the existing IDs in ``taken``.

    The ID is a hash of ``key_cols``, which must uniquely identify a row. Hash collisions are expected
    among billions of rows, so colliding rows are rehashed with a new seed until no collisions remain.
    """

    def hash_key(seed: int):
        return F.shiftrightunsigned(F.xxhash64(*key_cols, F.lit(seed)), 64 - bits)

    df = df.withColumn(id_col, hash_key(0))
    for seed in count(1):
        ids_df = (
            df.select(id_col)
            if taken is None
            else df.select(id_col).union(taken.select(id_col).distinct())
        )
        collisions_df = (
            ids_df.groupBy(id_col)
            .agg(F.count("*").alias("_holders"))
            .filter("_holders > 1")
        )
        if collisions_df.isEmpty():
            return df
        if (
            seed == 1
            and not df.groupBy(*key_cols).count().filter("count > 1").isEmpty()
        ):
            raise ValueError(f"rows must be unique in {list(key_cols)} to be given ids")
        df = materialize(
            df.join(collisions_df, id_col, "left")
            .withColumn(id_col, F.nvl2("_holders", hash_key(seed), id_col))
            .select(*df.columns)
        )
