import random
import zlib

import pyarrow as pa
import pytest

from tenderspark.llm import queries, toxicity
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_labels,
    read_texts,
)

# Nonsense words used as placeholders for real insults.
INSULTS = ["grumpfwaddle", "snorkwhiffle", "blightcroak"]


def generate_text_with_insults(seed: int, insults: list[str]) -> str:
    words = generate_text(seed, 100).split() + insults
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            doc_id,
            generate_text_with_insults(
                doc_id, [INSULTS[doc_id % 3]] * 3 * (doc_id % 5 == 0)
            ),
        )
        for doc_id in range(100, 500)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (6, None),
        (100, 1),
        (9999, 1),
    ]
    return make_documents_df(
        spark, [*rows, *make_edge_case_rows()]
    ), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, corpus_folder, tmp_path
):
    rows = queries.toxicity_scores(spark, corpus_folder).collect()
    assert len(rows) == len(read_texts(corpus_folder))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_labels(corpus_folder, "toxic")
    toxic_rows, clean_rows = (
        [row for row in rows if row.held_out and labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(row.predicted for row in toxic_rows) >= 0.7 * len(toxic_rows)
    assert sum(row.predicted for row in clean_rows) <= 0.03 * len(clean_rows)
    assert sum(a.score > b.score for a in toxic_rows for b in clean_rows) >= 0.95 * len(
        toxic_rows
    ) * len(clean_rows)

    flipped_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = queries.read_table(spark, corpus_folder, "labels")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_folder}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        rows
    )


def test_model_generalizes_to_unseen_misspellings(labelled, odd_docs):
    model = toxicity.fit(*labelled)
    texts = [
        generate_text_with_insults(1, words)
        for words in ([], ["GRUMPFWADLE!", "snorkwhiffles", "blightcroakk"] * 2)
    ]
    clean_score, misspelled_score = model.predict(pa.array(texts))
    assert clean_score < 0.1 and misspelled_score > 0.9
    scores = [row.score for row in toxicity.score(odd_docs, model).collect()]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.3 for score in scores
    )


@pytest.mark.parametrize("documents, size", [(30, 10**6), (1000, 10_000)])
def test_training_sample_respects_document_and_byte_limits(
    labelled, monkeypatch, documents, size
):
    monkeypatch.setattr(toxicity, "train", lambda texts, *_: texts.to_pylist())
    sample = toxicity.fit(*labelled, sample_documents=documents, sample_bytes=size)
    assert 10 < len(sample) <= documents and sum(map(len, sample)) <= size


def test_empty_documents_or_labels(spark, odd_docs, no_docs):
    model = toxicity.fit(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(no_docs, model).collect() == []
    assert all(row.score < 0.1 for row in toxicity.score(odd_docs, model).collect())
