"""Helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderspark.session import SETTINGS

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Set the library's Arrow batch size unless one is configured. Executors retain buffers once they have grown."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SETTINGS[BATCH_BYTES_CONFIG_KEY])


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``column`` data each, to bound memory usage."""
    for batch in filter(len, batches):
        byte_lengths = pc.binary_length(batch[column]).to_numpy()
        slice_ids = np.cumsum(byte_lengths, dtype=np.int64) // target_bytes
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. Input must be sorted by the numeric ``key_column``."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key_column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def flat_map_by_key(
    df: DataFrame, func: Callable[..., Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the non-key values of ``(key, text or bytes, ...)`` rows, returning ``key`` plus ``output_ddl`` columns."""
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)
    input_columns = df.columns[1:]

    def flat_map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, input_columns[0]):
            results = [
                list(func(*values))
                for values in zip(*(batch[name].to_pylist() for name in input_columns))
            ]
            if any(results):
                arrays = map(
                    pa.array, zip(*chain.from_iterable(results)), arrow_schema.types
                )
                keys = repeat_each(batch["key"], map(len, results))
                yield pa.record_batch([keys, *arrays], ["key", *arrow_schema.names])

    return df.mapInArrow(flat_map_batches, StructType([df.schema["key"], *schema]))


def repeat_each(values: pa.Array, counts: Iterable[int]) -> pa.Array:
    """Repeat each value the number of times given by ``counts``."""
    return values.take(np.repeat(np.arange(len(values)), list(counts)))
