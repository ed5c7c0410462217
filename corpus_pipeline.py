"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, folder)``, where ``folder`` contains the ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns, including any extra ones, and all
stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark.llm import (
    bpe,
    decontamination,
    documents,
    quality,
    secret_scan,
    simhash,
)
from tenderspark.llm.batches import set_default_batch_size
from tenderspark.llm.queries import (
    BPE_RANKS_FILE,
    read_table,
    tokenizer_file,
    select_trusted_documents,
)
from tenderspark.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to those labelled as good (if any)."""
    weights = quality.fit_weights(
        select_trusted_documents(docs, read_table(spark, folder, "labels")), docs
    )
    return quality.drop_low_quality(docs, weights)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate to one row per cluster of near or exact duplicates. Texts with no words form one cluster."""
    set_default_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, verbatim or edited. Null and empty texts are kept."""
    set_default_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, folder, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = secret_scan.redact_secrets(docs, repository="doc_id", owner="source")
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text as token ``ids`` and flag whether it round-trips. Null and empty texts have no tokens."""
    set_default_batch_size(spark)
    codec = bpe.load_codec(spark, tokenizer_file(BPE_RANKS_FILE))
    hashed_docs = docs.withColumn("digest", F.sha2(documents.sanitize_text(docs), 256))
    return bpe.encode(
        hashed_docs, codec, keep=("doc_id", "lang", "source", "digest")
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) = digest AS round_trips",
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents in ``folder``, materializing each result to shared storage as Parquet."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
