"""All credentials in this file are fake test values."""

import re
from hashlib import sha256

from tenderspark.llm import queries, secret_scan
from tests.comparing import collect_as_dicts, assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    read_texts,
)

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def make_fake_hex(seed: int) -> str:
    return sha256(bytes([seed])).hexdigest()[:32]


def make_fake_token(seed: int) -> str:
    return "ghp_" + "".join(f"{digit}Z" for digit in make_fake_hex(seed)[:12])


def reference_scan(doc_id: int, text: str) -> dict:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = {
        f"n_{name}": sum(kind == name for _, _, kind, _ in spans)
        for name in BASE_PATTERNS
    }
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": sha256(serialized_spans.encode()).hexdigest(),
        "spans": serialized_spans,
    }


def test_base_spans_match_reference_scan(spark, corpus_folder, tmp_path):
    edge_case_texts = [
        f'😀é PassWord : \'hunter2x\' token=short ApiKey"="{make_fake_hex(1)}"',
        "token: token: abcdefgh, toKen=abcdef toKen=abcdefgh secret=\nabcdefgh",
        f"AKIA{'Q' * 15} AKIA{'Q' * 16} xAKIAAKIA{'7' * 24}",
        f"{'a' * 23} {'a' * 24}{generate_text(1, 50_000)} é {make_fake_hex(2)}",
        f"{make_fake_hex(3)} é " * 3000,
    ]
    texts = read_texts(corpus_folder) | {
        -1 - i: text for i, text in enumerate(edge_case_texts)
    }
    make_documents_df(spark, texts.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.secret_findings(spark, str(tmp_path))
    rows = collect_as_dicts(result_df)
    for row in rows:
        row["spans"] = ",".join(
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in BASE_PATTERNS
        )
    assert_same_rows(
        rows, [reference_scan(*doc) for doc in texts.items()], ("n_live", "n_example")
    )
    assert not uses_python_udf(result_df)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [
        *(
            (i, f"see {make_fake_token(1)} and {make_fake_hex(1)}", f"owner{i}")
            for i in range(6)
        ),
        *((10 + i, f"use {make_fake_token(2)}", "one owner") for i in range(6)),
        *[(20, f"db://app:{make_fake_hex(3)[:12]}@host", None)] * 7,
        (21, f"use {make_fake_token(4)}", "a"),
        (22, f"use {make_fake_token(4)}", None),
        (
            23,
            f"password = changeme or ghp_{'x' * 24} in AbstractSingletonProxyFactoryBean2",
            "a",
        ),
    ]
    actual = secret_scan.scan_secrets(
        make_documents_df(spark, rows), "doc_id", "source"
    ).collect()
    assert len(actual) == len(rows)
    verdicts = {
        row.doc_id: [tuple(finding[2:]) for finding in row.findings] for row in actual
    }
    assert verdicts[0] == [("hex", "example", 6, 6)]
    assert verdicts[10][0] == ("vendor", "live", 6, 1)
    assert verdicts[20] == [("url", "live", 1, 1)]
    assert verdicts[21][0] == verdicts[22][0] == ("vendor", "shared", 2, 2)
    assert verdicts[23] == [("assign", "placeholder", 1, 1)]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret_text = f'é token = "{make_fake_hex(1)}" 😀 {make_fake_hex(2)}'
    redacted_text = 'é [REDACTED]" 😀 [REDACTED]'
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (7, secret_text),
            (None, secret_text),
            (30, secret_text, "a"),
            (30, secret_text, "b"),
        ],
    )
    expected = [
        row | {"text": redacted_text} if row["text"] == secret_text else row
        for row in collect_as_dicts(docs_df)
    ]
    assert_same_rows(
        collect_as_dicts(secret_scan.redact_secrets(docs_df, "doc_id", "source")),
        expected,
    )


def test_empty_input(no_docs):
    assert secret_scan.scan_secrets(no_docs, "doc_id", "source").collect() == []
