"""Read the latest committed versions of the store's Parquet tables with their declared schemas."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, fields, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.operators.lookups import Lookups
from tenderspark.operators.profiles import build_source_profiles, with_profile
from tenderspark.operators.projection import deduplicate_by_key
from tenderspark.sinks.journal import Batch, Journal


@dataclass(frozen=True)
class NoticeTables:
    """A parent table with one row per notice, and four child tables ordered by their first column."""

    tender: DataFrame
    customer_details: DataFrame
    lot_details: DataFrame
    award_details: DataFrame
    attachments: DataFrame

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        return ((name, getattr(self, name)) for name in self.names())


class Tables:
    """A snapshot of the tables that jobs read and update.

    A table's initial version is ``<folder>/<name>.parquet`` (a file or directory), or empty if ``folder``
    is None. Jobs commit new versions to ``store``, which defaults to ``folder``. An instance is pinned
    to the versions that were current when it was created, so reads are consistent across tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, store: str | None = None
    ):
        self.spark = spark
        self.folder = folder
        journal = Journal(spark, store or folder)
        self.journal = replace(journal, until=journal.last_number())

    def read(self, name: str) -> DataFrame:
        if self.folder is None or self.journal.until and self.journal.writers(name):
            return self.journal.read_latest(name, schemas.TABLES[name])
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def refreshed(self) -> "Tables":
        """Return the latest snapshot of the same store."""
        return Tables(self.spark, self.folder, self.journal.folder)

    def change(self) -> AbstractContextManager[Batch]:
        """Start a batch that atomically replaces the tables it writes. Raise if this snapshot is stale."""
        if self.refreshed().journal != self.journal:
            raise RuntimeError(
                f"another job has changed the store {self.journal.folder} since it was read"
            )
        return self.journal.new_batch()

    @cached_property
    def notices(self) -> NoticeTables:
        return NoticeTables(*(self.read(name) for name in NoticeTables.names()))

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.read("lookups"))

    @cached_property
    def profiles(self) -> DataFrame:
        return build_source_profiles(self.read("app_sources"))

    def inbox(self, folder: str) -> DataFrame:
        """Return the files that landed in the given inbox folder."""
        return self.read("inbox_files").filter(F.col("folder") == folder)

    def listing(self) -> DataFrame:
        """Return the scraped listing rows, deduplicated by ``row_id``."""
        return deduplicate_by_key(self.read("listing_rows"), "row_id")

    def profiled_listing(self) -> DataFrame:
        """Return the deduplicated listing rows with their source profiles."""
        return with_profile(self.listing(), self.profiles)
