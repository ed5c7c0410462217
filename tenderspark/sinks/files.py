"""Write files with custom names, which Spark's built-in writers do not support.

Tasks stream each file to a hidden temporary path and then rename it. Readers never see a partial
file, and writes are idempotent across retried or speculative tasks.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark import storage
from tenderspark.functions.arrays import ColumnOrName
from tenderspark.functions.text import after

# Maximum length of a path component on common file systems.
MAX_NAME_BYTES = 255


@dataclass(frozen=True)
class Framing:
    """The bytes written before, between and after the records of a file."""

    opening: bytes = b""
    separator: bytes = b""
    closing: bytes = b""


def is_valid_file_name(text: ColumnOrName, spare_bytes: int = 0) -> Column:
    """Check whether ``text`` is a valid path component, reserving ``spare_bytes`` of the length limit."""
    is_illegal = F.regexp_like(text, F.lit(r"[/\x00]|\A\.{0,2}\z"))
    return F.coalesce(
        ~is_illegal & (F.octet_length(text) + spare_bytes <= MAX_NAME_BYTES),
        F.lit(False),
    )


def safe_name(text: ColumnOrName, spare_bytes: int = 0) -> Column:
    """Return ``text`` if it is a valid file name, otherwise a hash-based name that keeps distinct inputs distinct."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(is_valid_file_name(text, spare_bytes), text).otherwise(
        F.concat_ws("", F.lit("~"), F.sha2(text, 256))
    )


def write_files(
    df: DataFrame,
    folder: str,
    framing: Framing = Framing(),
    order_by: Sequence[str] = (),
) -> None:
    """Write ``(path, content)`` rows as one file per relative path, with contents sorted by ``order_by``."""
    write_presorted_files(
        df.repartition("path").sortWithinPartitions("path", *order_by), folder, framing
    )


def write_presorted_files(df: DataFrame, folder: str, framing: Framing) -> None:
    """Like :func:`write_files`, but each path's rows must already be contiguous and sorted within one partition."""
    output_uri = storage.to_arrow_path(df.sparkSession, folder)
    opening = framing.opening
    separator = framing.separator
    closing = framing.closing

    # These closures capture only plain values, so executors do not need this package installed.
    def iter_path_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            for path, (start, end) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                yield path, separator.join(batch["content"][start:end].to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(output_uri)
        for path, chunks in groupby(iter_path_chunks(batches), key=itemgetter(0)):
            parent = posixpath.dirname(f"{root}/{path}")
            file_system.create_dir(parent)
            temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
            with file_system.open_output_stream(temp_path) as stream:
                for index, (_, content) in enumerate(chunks):
                    stream.writelines([separator if index else opening, content])
                stream.write(closing)
            file_system.move(temp_path, f"{root}/{path}")
        return iter(())

    write_df = df.selectExpr("path", "CAST(content AS BINARY)").mapInArrow(
        write_partition, "path string"
    )
    write_df.write.format("noop").mode("append").save()


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the relative ``path`` of each file whose name matches a glob. The folder must exist."""
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    root = unquote(urlsplit(storage.qualify_path(spark, folder)).path)
    return files.select(after("path", f"{root}/").alias("path"))
