import re

import numpy as np

import corpus_pipeline
from tenderspark.llm import bpe, queries
from tenderspark.storage import materialize
from tests.llm.corpus import make_documents_df, make_edge_case_rows


def test_each_stage_processes_previous_stage_output(spark, sample_folder):
    sample_df = queries.read_table(spark, sample_folder, "documents")
    docs_df = sample_df.unionByName(
        make_documents_df(spark, make_edge_case_rows()), allowMissingColumns=True
    )
    docs_df = docs_df.union(docs_df.filter("doc_id < 50"))
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_folder)))
    assert all(df.dtypes == docs_df.dtypes for df in outputs[:-1])
    raw, filtered, deduplicated, decontaminated, redacted, encoded = (
        df.collect() for df in outputs
    )

    assert set(raw) > set(filtered) > set(deduplicated) > set(decontaminated)
    assert all(
        len(row.text.split()) >= 50 and "###" not in row.text for row in filtered
    )
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.6 * sample_df.count()
    )
    items = [
        row.text
        for row in queries.read_table(spark, sample_folder, "benchmark").collect()
    ]
    assert set(deduplicated) - set(decontaminated) == {
        row for row in deduplicated if any(item in row.text for item in items)
    }

    rows_with_secrets = {
        row for row in decontaminated if re.search("[0-9a-f]{24}", row.text)
    }
    assert (
        rows_with_secrets
        and set(decontaminated) - set(redacted) == rows_with_secrets
        and len(redacted) == len(decontaminated)
    )
    assert all(
        row.n_chars == len(row.text) and not re.search("[0-9a-f]{24}", row.text)
        for row in redacted
    )

    codec = bpe.Codec(bpe.read_ranks(queries.tokenizer_file(queries.BPE_RANKS_FILE)))
    decoded = [
        codec.decode(np.array(row.ids)).decode() for row in encoded if row.round_trips
    ]
    assert sorted(decoded) == sorted(row.text for row in redacted)


def test_redaction_and_encoding_preserve_edge_case_rows(spark, sample_folder, odd_docs):
    redacted_df = corpus_pipeline.redact_secrets(spark, odd_docs, sample_folder)
    assert sorted(redacted_df.collect(), key=str) == sorted(odd_docs.collect(), key=str)
    encoded = corpus_pipeline.encode_tokens(spark, odd_docs, sample_folder).collect()
    assert [(row.doc_id, row.round_trips) for row in encoded] == [
        (doc_id, True) for doc_id, _ in make_edge_case_rows()
    ]


def test_handles_empty_tables(spark, sample_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, sample_folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
