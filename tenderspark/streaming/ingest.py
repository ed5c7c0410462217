"""Streaming ingestion of notice files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderspark.jobs.loading import LOADED_FILES, stage_records
from tenderspark.operators.validation import LANDING_RULES, Rule
from tenderspark.sinks.journal import Batch, Journal
from tenderspark.sources.inbox import Files, overlooked_files, watch_folder
from tenderspark.streaming.batches import start_journaled_stream


def stream_ingest(
    source: Files,
    folder: str,
    rules: Sequence[Rule] = LANDING_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Validate and stage a stream of inbox rows, or the files that arrive in a folder.

    The output matches the batch import and can be read with :func:`tenderspark.jobs.loading.imported_records`.
    Underscore-prefixed files do not trigger a micro-batch, but are ingested with the next one.
    """
    if not isinstance(source, str):
        return start_journaled_stream(
            source, folder, partial(stage_records, rules=rules), trigger_interval
        )

    def stage_with_hidden_files(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        hidden_files_df = overlooked_files(spark, source)
        new_files_df = hidden_files_df.join(
            Journal(spark, folder).read_latest("overlooked", LOADED_FILES),
            "file_id",
            "left_anti",
        )
        stage_records(batch_df.union(new_files_df), batch, rules)
        batch.write("overlooked", hidden_files_df.select("file_id"))

    return start_journaled_stream(
        watch_folder(SparkSession.active(), source),
        folder,
        stage_with_hidden_files,
        trigger_interval,
    )
