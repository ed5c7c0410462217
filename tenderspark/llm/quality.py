"""Quality filtering in native Spark: count-based rules and a hashed n-gram likelihood ratio against trusted text.

The ratio follows the importance weights of Xie et al. (2023): one multinomial over hashed unigrams
and bigrams is fitted to trusted documents, and one to the whole raw corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.arrays import nested_literal, let, struct_of
from tenderspark.llm import documents
from tenderspark.operators.projection import with_computed
from tenderspark.storage import cached

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Tokenize punctuation separately so that it is counted the same whichever word it is attached to.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

BUCKETS = 2**15
# Additive smoothing for observed and expected counts, which shrinks the weights of sparse buckets toward zero.
PRIOR_COUNT = 2.0
# Weights are fixed-point integers in this unit, so that sums do not depend on the order of addition.
WEIGHT_UNIT = 1e-4
MIN_SCORE = -0.25


def fit_weights(
    trusted_docs: DataFrame, raw_docs: DataFrame, n_buckets: int = BUCKETS
) -> list[int]:
    """Return the log ratio of each bucket's probability in the trusted documents to that in the raw corpus.

    Counts every n-gram in both inputs, but collects only one value per bucket to the driver. All
    weights are zero if either input has no text.
    """
    tagged = documents.texts(trusted_docs).withColumn("is_trusted", F.lit(True))
    tagged = tagged.union(
        documents.texts(raw_docs).withColumn("is_trusted", F.lit(False))
    )
    counts = (
        tagged.select(
            "is_trusted",
            F.explode_outer(hashed_ngrams(F.col("text"), n_buckets)).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(
            F.count_if("is_trusted").alias("trusted"),
            F.count_if(~F.col("is_trusted")).alias("raw"),
        )
        .filter("bucket IS NOT NULL")
    )
    with cached(counts):
        scale = counts.select(F.try_divide(F.sum("trusted"), F.sum("raw"))).first()[0]
        ratio = (F.col("trusted") + PRIOR_COUNT) / (F.col("raw") * scale + PRIOR_COUNT)
        weight_by_bucket = dict(
            counts.select(
                "bucket", F.round(F.log(ratio) / WEIGHT_UNIT).cast("int")
            ).collect()
        )
    return [weight_by_bucket.get(bucket) or 0 for bucket in range(n_buckets)]


def evaluate_quality(
    docs: DataFrame, weights: Sequence[int], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each document's text statistics, ``score``, and ``base_failed`` and ``kept`` flags.

    The base rules reject short or highly repetitive texts, including null and empty ones. The score is
    the mean n-gram log-likelihood ratio in nats, or zero if there are no n-grams. A document is kept
    if it passes the rules and scores at least ``min_score``. Rows are evaluated independently.
    """
    return _with_quality_columns(docs, weights, min_score).select(
        "doc.doc_id",
        "counts.n_words",
        "counts.word_chars",
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        _count_duplicate_lines(F.col("text")).alias("n_dup_lines"),
        "counts.n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def drop_low_quality(
    docs: DataFrame, weights: Sequence[int], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return only the documents that :func:`evaluate_quality` marks as ``kept``."""
    return (
        _with_quality_columns(docs, weights, min_score).filter("kept").select("doc.*")
    )


def _with_quality_columns(
    docs: DataFrame, weights: Sequence[int], min_score: float
) -> DataFrame:
    df = docs.select(
        F.struct("*").alias("doc"), documents.sanitize_text(docs).alias("text")
    )
    df = with_computed(
        df,
        counts=_word_counts(F.col("text")),
        score=_mean_log_ratio(F.col("text"), weights),
    )
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


def hashed_ngrams(text: Column, n_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram. The last bigram pairs the final token with end of text."""

    def bucket_ngrams(hashes: Column) -> Column:
        next_hashes = F.slice(hashes, 2, F.size(hashes))
        return F.concat(
            F.transform(hashes, lambda token_hash: F.pmod(token_hash, n_buckets)),
            F.zip_with(
                hashes,
                next_hashes,
                lambda first, second: F.pmod(F.hash(first, second), n_buckets),
            ),
        )

    return let(
        F.transform(
            F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
            lambda token: F.hash(token),
        ),
        bucket_ngrams,
    )


def _mean_log_ratio(text: Column, weights: Sequence[int]) -> Column:
    weight_lookup = nested_literal(list(weights), "array<bigint>")

    def average_weights(ngrams: Column) -> Column:
        total = F.aggregate(
            ngrams,
            F.lit(0).cast("long"),
            lambda acc, bucket: acc + F.get(weight_lookup, bucket),
        )
        return total * WEIGHT_UNIT / F.greatest(F.size(ngrams), F.lit(1))

    return let(hashed_ngrams(text, len(weights)), average_weights)


def _word_counts(text: Column) -> Column:
    return let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: struct_of(
            n_words=F.size(words).cast("long"),
            word_chars=F.length(F.array_join(words, "")).cast("long"),
            n_repeat_words=_count_repeated_words(words),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting the n-grams makes duplicates adjacent."""

    def build_ngram(_: Column, start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return struct_of(phrase=phrase, start=start)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                F.get(ngrams, index - 1)["phrase"], F.get(ngrams, index + 1)["phrase"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
        )

    ngrams = F.sort_array(
        F.transform(F.slice(words, REPEAT_WINDOW, F.size(words)), build_ngram)
    )
    return let(let(ngrams, find_duplicate_starts), count_covered_words)


def _count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")
