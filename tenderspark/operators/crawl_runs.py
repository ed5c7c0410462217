"""Recency filtering, deduplication and stop conditions for the scraped rows of a crawl run.

Rows within a run are ordered by ``row_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderspark.functions.identity import NOTICE_KEY_COLUMNS, hash_columns
from tenderspark.functions.text import cleaned
from tenderspark.operators.fields import derive_urls
from tenderspark.operators.joins import first_per_key, skew_safe_join
from tenderspark.operators.profiles import get_publish_threshold
from tenderspark.operators.sequence import (
    get_batch_number,
    with_row_numbers,
    with_running_totals,
)
from tenderspark.storage import materialize

MAX_NOTICES_PER_RUN = 2000
RUN_PARTS = 512
MAX_DUPLICATES_PER_RUN = 4


def is_recent(date_column: str, crawl_time_column: str = "crawled_at") -> Column:
    """Check whether a date is on or after the source's publish threshold. Null dates count as recent."""
    return F.coalesce(
        F.col(date_column) >= get_publish_threshold(crawl_time_column), F.lit(True)
    )


def filter_recent(
    rows: DataFrame,
    date_column: str = "publish_date",
    crawl_time_column: str = "crawled_at",
) -> DataFrame:
    """Keep rows with a recent date, evaluating each row independently. Requires the ``profile`` column."""
    return rows.filter(is_recent(date_column, crawl_time_column))


def truncate_at_first_stale(rows: DataFrame) -> DataFrame:
    """Return the rows of each run that precede its first stale row, numbered by ``position``.

    Portals list the newest notices first, so everything after a stale notice has already been crawled.
    """
    flagged = materialize(
        rows.select(
            "row_id",
            "run_id",
            "publish_date",
            is_recent("publish_date").alias("is_recent"),
        )
    )
    cutoffs = (
        flagged.filter("NOT is_recent")
        .groupBy("run_id")
        .agg(F.min("row_id").alias("first_stale"))
    )
    recent = skew_safe_join(flagged, cutoffs, ["run_id"]).filter(
        "first_stale IS NULL OR row_id < first_stale"
    )
    numbered = with_row_numbers(recent, ["run_id"], ["row_id"], "position")
    return numbered.selectExpr(
        "row_id", "run_id", "CAST(position AS INT)", "publish_date"
    )


def with_identity(rows: DataFrame) -> DataFrame:
    """Derive the natural key columns of a notice. Requires the ``profile`` column."""
    return derive_urls(rows).withColumn("notice_type", F.col("profile.notice_type"))


def add_identifier(rows: DataFrame) -> DataFrame:
    """Add ``identifier``, a deduplication key hashed from the notice key columns."""
    return rows.withColumn("identifier", hash_columns(*NOTICE_KEY_COLUMNS))


def deduplicate_against_history(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Return the earliest row for each notice key that is not already in ``history``."""
    cleaned_history = history.withColumn("notice_no", cleaned("notice_no"))
    existing_keys = cleaned_history.select(
        F.struct(*NOTICE_KEY_COLUMNS).alias("_identity")
    )
    keyed = rows.withColumn("_identity", F.struct(*NOTICE_KEY_COLUMNS)).drop(
        *NOTICE_KEY_COLUMNS
    )
    earliest = first_per_key(keyed, ["_identity"], ["crawled_at", "row_id"])
    new_rows = earliest.join(existing_keys.distinct(), "_identity", "left_anti")
    return new_rows.select("*", "_identity.*").select(*rows.columns)


def truncate_after_duplicates(
    rows: DataFrame, history: DataFrame, max_duplicates: int = MAX_DUPLICATES_PER_RUN
) -> DataFrame:
    """Return each run's rows until it reaches ``max_duplicates`` duplicates of stored or previously listed notices."""
    keys = rows.select("row_id", "run_id", "crawled_at", *NOTICE_KEY_COLUMNS)
    new_rows = deduplicate_against_history(keys, history).selectExpr(
        "row_id", "true AS is_new"
    )
    flagged = materialize(
        keys.join(new_rows, "row_id", "left").selectExpr(
            "row_id", "run_id", "isnull(is_new) is_seen"
        )
    )
    return (
        with_running_totals(
            flagged,
            ["run_id"],
            ["row_id"],
            {"seen_so_far": F.expr("IF(is_seen, 1, 0)")},
        )
        .filter(F.col("seen_so_far") < max_duplicates)
        .withColumn("seen_so_far", F.col("seen_so_far").cast("int"))
    )


def cap_and_batch_runs(
    rows: DataFrame, batch_size: int, max_rows: int = MAX_NOTICES_PER_RUN
) -> DataFrame:
    """Return the first ``max_rows`` rows of each run, with ``notice_index``, ``batch_no`` and ``batch_size``."""

    def limit_per_group(df: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy("row_id")
        )
        return df.select("row_id", "run_id", row_number.alias("notice_index")).filter(
            F.col("notice_index") <= max_rows
        )

    # Limit each salt bucket first, so the task that numbers a run receives at most ``max_rows`` rows per bucket.
    candidates = limit_per_group(
        rows, "run_id", F.pmod(F.xxhash64("row_id"), RUN_PARTS)
    )
    return (
        limit_per_group(candidates, "run_id")
        .withColumn("batch_no", get_batch_number("notice_index", batch_size))
        .withColumn(
            "batch_size",
            F.count("*").over(Window.partitionBy("run_id", "batch_no")).cast("int"),
        )
    )
