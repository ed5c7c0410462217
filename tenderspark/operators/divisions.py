"""Predict a notice's product division (the first two digits of a CPV code) from its titles and category.

The classifier is a bag-of-words naive Bayes model. It is stored as a table with one row per word, so
the vocabulary can stay distributed during both training and scoring.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tenderspark import schemas
from tenderspark.functions.arrays import first_entry
from tenderspark.functions.text import first_match, words
from tenderspark.operators.joins import broadcast_if_files_small

TEXT_COLUMNS = ("notice_title", "local_title", "category")
MODEL_SCHEMA = schemas.record(
    (schemas.STRING, "word"), (MapType(schemas.STRING, schemas.BIGINT), "weights")
)

# Sentinel token added to every notice, so its weights are the class priors.
PRIOR_WORD = ""
SMOOTHING = 0.1
# Log probabilities are stored as scaled integers so that sums do not depend on aggregation order.
WEIGHT_SCALE = 1_000_000
HOLDOUT_MODULUS = 5


def with_labels(tender_df: DataFrame) -> DataFrame:
    """Add ``label`` (the division of the notice's first CPV code) and ``split`` (train, test or unlabelled)."""
    label = first_match(first_entry("cpvs.cpv_code"), r"\A([0-9]{2})[0-9]{6}\z")
    split_expr = f"IF(label IS NULL, 'unlabelled', IF(posting_id % {HOLDOUT_MODULUS} = 0, 'test', 'train'))"
    return tender_df.withColumn("label", label).withColumn("split", F.expr(split_expr))


def _explode_words() -> Column:
    return F.explode(
        F.array_append(words(*map(F.lower, TEXT_COLUMNS)), PRIOR_WORD)
    ).alias("word")


def count_words(labelled_df: DataFrame) -> DataFrame:
    """Count the notices that contain each ``word``, per ``label``."""
    return (
        labelled_df.select("label", _explode_words()).groupBy("word", "label").count()
    )


def fit_model(word_counts_df: DataFrame) -> DataFrame:
    """Compute each word's ``weights``: a map from division to the word's scaled log probability in that division."""
    counts_df = word_counts_df.groupBy("word").agg(
        F.expr("map_from_entries(collect_list(struct(label, count))) AS counts")
    )
    # Safe to collect: one row per two-digit division (at most 100), plus the grand total.
    totals = (
        word_counts_df.rollup("label")
        .agg(F.sum("count"), F.count_distinct("word"))
        .collect()
    )
    vocab_size = max((distinct_count for _, _, distinct_count in totals), default=0)
    weight_exprs = (
        f"'{label}', CAST({WEIGHT_SCALE} * (ln(coalesce(counts['{label}'], 0) + {SMOOTHING}D)"
        f" - IF(word = '{PRIOR_WORD}', 0, {math.log(total + SMOOTHING * vocab_size)}D)) AS BIGINT)"
        for label, total, _ in totals
        if label is not None
    )
    weights_type = MODEL_SCHEMA["weights"].dataType.simpleString()
    return counts_df.selectExpr(
        "word", f"CAST(map({', '.join(weight_exprs)}) AS {weights_type}) AS weights"
    )


def predict_divisions(
    notices_df: DataFrame, model_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``posting_id``, ``passthrough_cols`` and the ``predicted`` division (null if the model is empty)."""
    prior_row = model_df.filter(F.col("word") == PRIOR_WORD).first()
    if prior_row is None:
        return notices_df.selectExpr(
            "posting_id", *passthrough_cols, "CAST(NULL AS STRING) AS predicted"
        )
    scores_expr = ", ".join(
        f"struct(sum(weights['{label}']) AS score, '{label}' AS division)"
        for label in prior_row.weights
    )
    return (
        notices_df.select("posting_id", *passthrough_cols, _explode_words())
        .join(broadcast_if_files_small(model_df), "word")
        .groupBy("posting_id", *passthrough_cols)
        .agg(F.expr(f"array_max(array({scores_expr})).division AS predicted"))
    )


def compute_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return the notice count and prediction accuracy for the test split."""
    return predictions_df.filter("split = 'test'").selectExpr(
        "count(*) AS test_notices", "avg(CAST(predicted <=> label AS INT)) AS accuracy"
    )
