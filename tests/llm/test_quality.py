import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenderspark.llm import quality, queries, sql
from tests.comparing import collect_as_dicts, assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
    uses_python_udf,
    read_labels,
)


def test_counts_match_reference_sql(spark, corpus_folder):
    result_df = queries.quality_verdicts(spark, corpus_folder)
    rows = collect_as_dicts(result_df)
    assert_same_rows(
        rows,
        run_sql(sql.WORD_COUNTS_SQL, corpus_folder, "documents"),
        ("kept", "score"),
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert not uses_python_udf(result_df)


def test_predictions_match_held_out_labels(spark, sample_folder):
    docs_df, labels_df = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    weights = quality.fit_weights(
        queries.select_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0")),
        docs_df,
    )
    true_labels = read_labels(sample_folder, "quality")
    rows = (
        quality.evaluate_quality(docs_df, weights)
        .filter("doc_id % 2 = 1 AND NOT base_failed")
        .collect()
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.kept) for row in rows if row.doc_id in true_labels
    )
    assert set(confusion_matrix) == {(1, True), (0, False)}


def test_score_equals_mean_multinomial_log_likelihood_ratio(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80) + " ##" * (doc_id % 3) * 20)
        for doc_id in range(30)
    ]
    docs_df = make_documents_df(spark, rows)
    ngrams = dict(
        docs_df.select("doc_id", quality.hashed_ngrams(F.col("text"), 64)).collect()
    )
    raw_counts = Counter(bucket for buckets in ngrams.values() for bucket in buckets)
    trusted_counts = Counter(
        bucket
        for doc_id, buckets in ngrams.items()
        if doc_id % 3 == 0
        for bucket in buckets
    )
    scale = trusted_counts.total() / raw_counts.total()
    prior = quality.PRIOR_COUNT
    weights = quality.fit_weights(docs_df.filter("doc_id % 3 = 0"), docs_df, 64)
    for row in quality.evaluate_quality(docs_df, weights).collect():
        log_ratios = [
            math.log(
                (trusted_counts[bucket] + prior) / (raw_counts[bucket] * scale + prior)
            )
            for bucket in ngrams[row.doc_id]
        ]
        assert row.score == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-4)


def test_filters_by_rules_only_without_trusted_documents(odd_docs, no_docs):
    weights = quality.fit_weights(no_docs, odd_docs)
    assert quality.evaluate_quality(odd_docs, weights).count() == len(
        make_edge_case_rows()
    )
    filtered_df = quality.drop_low_quality(odd_docs, weights, min_score=0)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert Counter((row.doc_id, row.kept) for row in filtered_df.collect()) == {
        (6, "mine"): 2,
        (7, "mine"): 2,
        (None, "mine"): 1,
        (10, "mine"): 1,
    }


def test_handles_empty_input(no_docs):
    assert (
        quality.evaluate_quality(
            no_docs, quality.fit_weights(no_docs, no_docs)
        ).collect()
        == []
    )
