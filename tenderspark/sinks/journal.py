"""Atomic batch commits for the tables in an output folder.

A batch writes to its own directories, ``<folder>/<table>/batch=<number>-<attempt>``, and commits by
creating a marker in ``<folder>/_commits``. Readers see only committed batches, so a job that fails
midway leaves every table unchanged. Table data is never overwritten or deleted. Only one job at a
time may write to a folder.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderspark import storage


@dataclass(frozen=True)
class Batch:
    """A single attempt to update the tables in an output folder."""

    folder: str
    name: str

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    def table_folder(self, table: str) -> str:
        return f"{self.folder}/{table}/batch={self.name}"

    def file_folder(self, kind: str) -> str:
        """Return the folder for the batch's named files. Attempts share it, so a retry overwrites earlier files."""
        return f"{self.folder}/{kind}/batch={self.number}"

    def write(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write this batch's partition of a table and return a DataFrame backed by the written files."""
        df.write.partitionBy(*partition_by).parquet(self.table_folder(table))
        stored = df.sparkSession.read.schema(df.schema).parquet(
            self.table_folder(table)
        )
        return stored.selectExpr(*df.columns) if partition_by else stored

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return DataFrames backed by the written files."""
        spark = next(iter(tables.values())).sparkSession
        stored = storage.run_in_parallel(
            spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, stored))

    def write_days(
        self, table: str, df: DataFrame, day_col: str, *order_by: str
    ) -> None:
        """Write a small summary table as one sorted file per day, under ``<day_col>=<value>/batch=<name>``."""
        by_day = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, day_col
        )
        sorted_df = by_day.withColumn("batch", F.lit(self.name)).sortWithinPartitions(
            day_col, "batch", *order_by
        )
        sorted_df.write.mode("append").partitionBy(day_col, "batch").parquet(
            f"{self.folder}/{table}"
        )


@dataclass(frozen=True)
class Journal:
    """The commit log of an output folder, optionally limited to batch numbers up to and including ``until``."""

    spark: SparkSession
    folder: str
    until: int | None = None

    def batches(self) -> list[Batch]:
        committed = (
            Batch(self.folder, name)
            for name in storage.list_names(self.spark, f"{self.folder}/_commits")
        )
        return [
            batch
            for batch in committed
            if self.until is None or batch.number <= self.until
        ]

    def last_number(self) -> int:
        """Return the latest committed batch number, or 0 if there are no commits."""
        return max((batch.number for batch in self.batches()), default=0)

    def writers(
        self, table: str, candidates: Iterable[Batch] | None = None
    ) -> list[Batch]:
        """Return the committed batches that wrote to a table, in order."""
        written = set(storage.list_names(self.spark, f"{self.folder}/{table}"))
        return [
            batch
            for batch in (self.batches() if candidates is None else candidates)
            if f"batch={batch.name}" in written
        ]

    @contextmanager
    def new_batch(self, number: int | None = None) -> Iterator[Batch]:
        """Start a batch, using the next number by default, and commit it if the block exits without an error."""
        batch = Batch(
            self.folder,
            f"{number or self.last_number() + 1:09d}-{uuid.uuid4().hex[:12]}",
        )
        yield batch
        storage.create_marker(self.spark, f"{self.folder}/_commits/{batch.name}")

    def read_all(
        self, table: str, schema: StructType, after_batch: int = 0
    ) -> DataFrame:
        """Read an append-only table, optionally limited to rows added after a given batch number."""
        return self.read_batches(
            table,
            schema,
            [batch for batch in self.writers(table) if batch.number > after_batch],
        )

    def read_latest(self, table: str, schema: StructType) -> DataFrame:
        """Read the latest snapshot of a table that is fully replaced on each write."""
        return self.read_batches(table, schema, self.writers(table)[-1:])

    def read_batches(
        self, table: str, schema: StructType, batches: Iterable[Batch]
    ) -> DataFrame:
        return self._read(
            table, schema, [batch.table_folder(table) for batch in batches]
        )

    def read_days(
        self, table: str, schema: StructType, days: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the latest committed version of each daily partition, optionally limited to ``days``."""
        committed = self.batches()
        requested_days = None if days is None else set(map(str, days))
        partitions = (
            f"{table}/{name}"
            for name in storage.list_names(self.spark, f"{self.folder}/{table}")
            if "=" in name
            and (requested_days is None or name.split("=")[1] in requested_days)
        )
        latest_paths = [
            batch.table_folder(part)
            for part in partitions
            for batch in self.writers(part, committed)[-1:]
        ]
        return self._read(table, schema, latest_paths)

    def _read(self, table: str, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return storage.empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{table}"
        )
        return reader.parquet(*paths).selectExpr(*schema.names)
