import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderspark.llm import queries, suffix_dedup
from tenderspark.llm.suffix_array import SuffixArray
from tests.comparing import collect_as_dicts, assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_texts,
)


def reference_suffix_dedup(rows, window_size: int) -> list[dict]:
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for data in encoded_texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), data, doc_hashes in zip(rows, encoded_texts, window_hashes):
        duplicate_mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "removed": removed_spans,
                "kept": kept_bytes,
            }
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.text("ab\0", min_size=1, max_size=40),
    st.integers(1, 4),
    st.sampled_from([0, 8, 16]),
)
def test_deep_shallow_sort_matches_builtin_sort(base_text, repeats, shallow_depth):
    text = base_text.encode() * repeats
    suffixes = [text[start:] for start in range(len(text) + 1)] + [text]
    suffix_array = SuffixArray(suffixes, shallow_depth)
    expected = sorted(suffixes)
    assert [suffixes[i] for i in suffix_array.order] == expected
    assert sorted(suffix_array.order) == list(range(len(suffixes)))
    assert suffix_array.shared[1:-1] == [
        len(commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


def test_query_matches_sliding_window_reference(spark, corpus_folder):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in reference_suffix_dedup(list(read_texts(corpus_folder).items()), 400)
    ]
    assert_same_rows(
        collect_as_dicts(queries.repeated_passages(spark, corpus_folder)), expected
    )


def test_edge_case_rows_and_duplicates_at_length_threshold(spark):
    below_threshold = generate_text(11, 200)[:399]
    at_threshold = generate_text(12, 200)[:399]
    rows = [
        *make_edge_case_rows(),
        *((20 + i, f"{char}{below_threshold}{char}") for i, char in enumerate("12")),
        # Both accented characters share a UTF-8 lead byte, so the duplicate reaches 400 bytes mid-character.
        *((30 + i, f"{i}{at_threshold}{char}") for i, char in enumerate("éè")),
    ]
    actual = collect_as_dicts(
        suffix_dedup.remove_duplicate_substrings(make_documents_df(spark, rows))
    )
    assert_same_rows(actual, reference_suffix_dedup(rows, 400))
    assert {row["doc_id"]: row["kept"] for row in actual}[30] == b"0\xa9"


def test_length_threshold_counts_bytes_not_words(spark):
    # The texts are synthetic. Both passages have 60 words.
    short_passage, long_passage = (
        " ".join(f"{stem}{i:02}" for i in range(60)) for stem in ("abc", "defgh")
    )
    passages = [short_passage, short_passage, long_passage, long_passage, ""]
    rows = [
        (i, f"{generate_text(40 + i, 100)}{i}{passage}{i}{generate_text(50 + i, 100)}")
        for i, passage in enumerate(passages)
    ]
    actual = sorted(
        collect_as_dicts(
            suffix_dedup.remove_duplicate_substrings(make_documents_df(spark, rows))
        ),
        key=lambda row: row["doc_id"],
    )
    assert [row["n_bytes"] for row in actual] == [
        len(text.encode()) for _, text in rows
    ]
    assert [row["n_bytes"] - len(row["kept"]) for row in actual] == [
        0,
        0,
        len(long_passage),
        len(long_passage),
        0,
    ]


@pytest.mark.parametrize("passages_per_anchor", [3, 10_000])
def test_anchor_skew_does_not_change_result(spark, passages_per_anchor):
    rng = random.Random(1)
    phrases = ["".join(rng.choices("ab", k=rng.randint(3, 70))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices([*phrases, "a", "b", "é"], k=rng.randint(0, 8))))
        for doc_id in range(200)
    ]
    result_df = suffix_dedup.remove_duplicate_substrings(
        make_documents_df(spark, rows), 60, passages_per_anchor
    )
    assert_same_rows(collect_as_dicts(result_df), reference_suffix_dedup(rows, 60))


def test_empty_input(no_docs):
    assert suffix_dedup.remove_duplicate_substrings(no_docs).collect() == []
