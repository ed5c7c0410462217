import random
import struct
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderspark.llm import bpe, queries
from tests.comparing import collect_as_dicts, assert_same_rows
from tests.llm.corpus import make_edge_case_rows, read_texts

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "r",
    "e",
    "l",
    "'ll",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "1",
    "!",
    "the",
    "é",
    "字",
    "\U000323b0",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.tokenizer_file(queries.BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def deep_trees(ranks):
    """Return codecs with tiny leaves, so that nearly all tokens are determined by merging subtrees."""
    return [bpe.Codec(ranks, leaf_chars=size, short_piece=size) for size in (1, 7, 20)]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=40
    ).map("".join)
)
def test_codec_matches_tiktoken_and_round_trips_for_any_leaf_size(
    library, deep_trees, text
):
    for codec in deep_trees:
        (token_ids,) = codec.encode([text])
        assert token_ids.tolist() == library.encode_ordinary(text)
        assert codec.decode(token_ids) == text.encode()


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoin", "0123456789", " ", "-=", "的一是"]
)
def test_single_long_piece_matches_tiktoken(library, deep_trees, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=1501))
    assert deep_trees[1].encode([text])[0].tolist() == library.encode_ordinary(text)


def test_query_matches_tiktoken(spark, corpus_folder, library):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(token_ids := library.encode_ordinary(text)),
            "ids_sha256": sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest(),
            "decoded_sha256": sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in read_texts(corpus_folder).items()
    ]
    result_df = queries.bpe_round_trip(spark, corpus_folder)
    assert_same_rows(collect_as_dicts(result_df), expected)
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("Arrow") == 1
    )


def test_round_trips_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    codec = bpe.load_codec(spark, queries.tokenizer_file(queries.BPE_RANKS_FILE))
    decoded_df = bpe.encode(odd_docs, codec).select(
        "doc_id", "decoded", bpe.decode(F.col("ids"), codec)
    )
    assert decoded_df.collect() == [
        (doc_id, *[(text or "").encode()] * 2) for doc_id, text in make_edge_case_rows()
    ]
    assert (
        bpe.encode(odd_docs.filter("text IS NULL"), codec).select("ids").collect()
        == [([],)] * 2
    )
    assert bpe.encode(no_docs, codec).collect() == []
    assert (
        odd_docs.select(bpe.decode(F.lit(None).cast("array<int>"), codec)).first()[0]
        is None
    )
