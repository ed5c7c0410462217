"""Toxicity scoring with subword embeddings. Training uses a bounded sample, and inference runs on the executors."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderspark.llm import documents
from tenderspark.llm.batches import slice_batches_by_bytes
from tenderspark.llm.sharing import broadcast_with_code
from tenderspark.llm.subwords import Classifier, TrainingConfig, train
from tenderspark.operators.joins import skew_safe_join
from tenderspark.storage import materialize

SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 24 * 1024 * 1024


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Train a classifier on documents with a ``(doc_id, toxic)`` label, using only their full text for features.

    Documents are sampled in a deterministic pseudo-random order, up to ``sample_documents`` and
    ``sample_bytes``. Training needs about twenty times the sample size in memory. Null labels and IDs
    are ignored, rows are deduplicated, and conflicting labels resolve to toxic. If there are no toxic
    examples, all scores are low.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = documents.select_keyed_texts(docs)
    sizes = texts.select("key", "key.doc_id", F.octet_length("text").alias("bytes"))
    sort_keys = [F.xxhash64("key"), "key"]
    sampled_labels = materialize(
        skew_safe_join(
            sizes.filter(F.col("bytes") <= sample_bytes),
            valid_labels,
            ["doc_id"],
            "inner",
        )
        .distinct()
        .orderBy(*sort_keys)
        .limit(sample_documents)
        .withColumn("bytes_so_far", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(F.col("bytes_so_far") <= sample_bytes)
        .select("key", "toxic")
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "key")
        .distinct()
        .select("key.doc_id", "text", "toxic")
        .toArrow()
    )
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), training)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return the probability that each document's full text is toxic, as ``score``.

    Null and empty texts are scored from the model's bias alone.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": broadcast_model.value.predict(batch["text"]),
                }
            )

    return documents.texts(docs).mapInArrow(score_batches, "doc_id long, score double")
