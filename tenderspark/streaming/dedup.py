"""Streaming deduplication of scraped notices.

A watermark would drop a late-arriving first occurrence and emit a duplicate once its state has
expired. Instead, the recent state (notices listed within ``horizon`` of the latest crawl) only
prefilters the common duplicates. The few remaining rows are checked against the digests of all
emitted notices, which are sorted by bucket so that Parquet predicate pushdown can skip other buckets.

Both state tables are compacted in a binary-counter pattern: batch 12 covers batches 9 to 12, and
batch 8 covers 1 to 8. A million batches therefore require reading at most twenty folders.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderspark import schemas
from tenderspark.functions.identity import hash_columns
from tenderspark.functions.text import trimmed
from tenderspark.operators.joins import first_per_key
from tenderspark.sinks.journal import Batch, Journal
from tenderspark.storage import cached
from tenderspark.streaming.batches import start_journaled_stream

DEDUP_KEY_COLUMNS = ["script_name", "notice_no", "link"]
RECENT_NOTICES_SCHEMA = schemas.record(
    (schemas.STRING, "digest"), (schemas.TIMESTAMP, "crawled_at")
)
SEEN_NOTICES_SCHEMA = schemas.record(
    (schemas.INT, "bucket"), (schemas.STRING, "digest")
)
DEDUP_WINDOW = timedelta(days=7)
NUM_BUCKETS = 2**14


def stream_dedup(
    stream_df: DataFrame,
    folder: str,
    horizon: timedelta = DEDUP_WINDOW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream of scraped rows, appending each notice's first occurrence to the ``passed`` table."""

    def deduplicate_batch(batch_df: DataFrame, batch: Batch) -> None:
        journal = Journal(batch_df.sparkSession, folder)
        covering_batches = get_covering_batches(journal)
        batches_to_compact = [
            b
            for b in covering_batches
            if b.number > _clear_lowest_set_bit(batch.number)
        ]
        deduped_df = first_per_key(
            batch_df, DEDUP_KEY_COLUMNS, ["crawled_at", "row_id"]
        ).withColumn("digest", hash_columns(*DEDUP_KEY_COLUMNS))
        with cached(
            deduped_df.withColumn("bucket", F.pmod(F.hash("digest"), NUM_BUCKETS))
        ) as bucketed_df:
            candidates_df = bucketed_df.join(
                journal.read_batches("recent", RECENT_NOTICES_SCHEMA, covering_batches),
                "digest",
                "left_anti",
            )
            buckets = ", ".join(
                str(row.bucket)
                for row in candidates_df.select("bucket").distinct().collect()
            )
            history_df = journal.read_batches(
                "seen", SEEN_NOTICES_SCHEMA, covering_batches
            ).filter(f"bucket IN ({buckets or 'NULL'})")
            new_notices_df = batch.write(
                "passed",
                candidates_df.join(history_df, "digest", "left_anti").hint("rebalance"),
            )

            seen_df = journal.read_batches(
                "seen", SEEN_NOTICES_SCHEMA, batches_to_compact
            ).union(new_notices_df.select(*SEEN_NOTICES_SCHEMA.names))
            recent_df = journal.read_batches(
                "recent", RECENT_NOTICES_SCHEMA, batches_to_compact
            )
            batch.write_all(
                {
                    "seen": seen_df.orderBy("bucket"),
                    "recent": _get_latest_within_window(
                        horizon,
                        recent_df.union(
                            bucketed_df.select(*RECENT_NOTICES_SCHEMA.names)
                        ),
                    ),
                }
            )

    normalized_df = stream_df.withColumns(
        {name: F.coalesce(trimmed(name), F.lit("")) for name in ("notice_no", "link")}
    )
    return start_journaled_stream(
        normalized_df, folder, deduplicate_batch, trigger_interval
    )


def read_deduplicated_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated rows emitted so far, with ``notice_no`` and ``link`` trimmed."""
    return Journal(spark, folder).read_all("passed", schemas.LISTING_ROWS)


def get_covering_batches(journal: Journal) -> list[Batch]:
    """Return the batches whose ``seen`` and ``recent`` tables together cover all committed batches."""
    batches_by_number = {batch.number: batch for batch in journal.batches()}
    batch_number = max(batches_by_number, default=0)
    covering_batches = []
    while batch_number:
        covering_batches.append(batches_by_number[batch_number])
        batch_number = _clear_lowest_set_bit(batch_number)
    return covering_batches


def _clear_lowest_set_bit(number: int) -> int:
    return number & (number - 1)


def _get_latest_within_window(horizon: timedelta, df: DataFrame) -> DataFrame:
    cutoff = df.agg(
        F.max("crawled_at") - F.make_dt_interval(secs=F.lit(horizon.total_seconds()))
    ).scalar()
    return (
        df.filter(F.col("crawled_at") >= cutoff)
        .groupBy("digest")
        .agg(F.expr("max(crawled_at) crawled_at"))
    )
