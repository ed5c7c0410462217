"""Write a stream to a journal with exactly-once semantics for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenderspark.sinks.journal import Batch, Journal

BatchWriter = Callable[[DataFrame, Batch], object]


def make_idempotent_writer(
    folder: str, write_batch: BatchWriter
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that commits each micro-batch and skips replays of committed ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(batch_df.sparkSession, folder)
        if batch_id < journal.last_number():
            # Stateful operators save their state only when all their rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with journal.new_batch(batch_id + 1) as batch:
            write_batch(batch_df, batch)

    return process_batch


def start_journaled_stream(
    stream_df: DataFrame,
    folder: str,
    write_batch: BatchWriter,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream. Its checkpoint and output are stored in ``folder``, which must not be shared.

    The stream runs every ``trigger_interval``, e.g. ``"1 minute"``. If unset, it processes the available data and stops.
    """
    writer = stream_df.writeStream.foreachBatch(
        make_idempotent_writer(folder, write_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/_progress").start()
