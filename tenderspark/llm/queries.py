"""Queries that run each operator with its production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark.functions.arrays import nested_literal
from tenderspark.llm import (
    bpe,
    decontamination,
    pii,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from tenderspark.operators.joins import broadcast_if_result_small

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.3
SURROGATE_SECRET_CONFIG_KEY = "spark.tenderspark.surrogate.secret"

# Curated URL allowlist and blocklist entries.
LISTED_URLS = [
    {"host": "net", "path": "/", "verdict": url_filter.BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": url_filter.ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": url_filter.BLOCK},
    {"host": "org", "path": "/fr/", "verdict": url_filter.ALLOW},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` for documents labelled as high quality."""
    trusted_ids = labels.filter("quality = 1").select("doc_id")
    return docs.select("doc_id", "text").join(
        broadcast_if_result_small(trusted_ids), "doc_id", "left_semi"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using documents labelled high quality as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    weights = quality.fit_weights(
        select_trusted_documents(docs, read_table(spark, data_dir, "labels")), docs
    )
    return quality.evaluate_quality(docs, weights)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, and best-matching item with its alignment score."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("matches", 0)
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["score"], F.lit(0.0)).alias("score"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    codec = bpe.load_codec(spark, tokenizer_file(BPE_RANKS_FILE))
    return bpe.encode(
        read_table(spark, data_dir, "documents"), codec, packed=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    base_kinds = [rule.name for rule in secret_scan.BASE_RULES]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
        *(
            F.size(filter_findings("status", status)).cast("long").alias(f"n_{status}")
            for status in ("live", "example")
        ),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates, using the secret key from the session's ``SURROGATE_SECRET_CONFIG_KEY`` if set."""
    secret_key = spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, "").encode()
    return pii.replace_pii(read_table(spark, data_dir, "documents"), secret_key).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("replaced.kind")), ",").alias(
            "kinds"
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs matching the curated list are the labels for mining rules to classify the rest."""
    pages = read_table(spark, data_dir, "pages")
    entries = nested_literal(
        LISTED_URLS, "array<struct<host: string, path: string, verdict: string>>"
    )
    url_list = spark.range(1).select(F.inline(entries))
    return url_filter.classify_urls(
        pages,
        url_list,
        url_filter.mine_rules(url_filter.match_url_list(pages, url_list)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER_FILE),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
