import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenderspark.llm import queries, token_counts
from tests.comparing import collect_as_dicts, assert_same_rows
from tests.llm.corpus import make_edge_case_rows, read_texts

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "'",
    "'s",
    "a",
    "the",
    "7",
    ",",
    "...",
    "字",
    "。",
    "<|endoftext|>",
    "<s>",
]


def make_reference_token_counter(name: str):
    path = queries.tokenizer_file(name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def splitting_tokenizers():
    return [
        token_counts.JsonTokenizer(
            queries.tokenizer_file(queries.COUNTING_TOKENIZER_FILE)
        ),
        token_counts.SentencePieceTokenizer(
            queries.tokenizer_file("piece_bpe_32k.model")
        ),
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
    ).map("".join)
)
def test_splitting_at_every_boundary_preserves_token_count(splitting_tokenizers, text):
    for tokenizer in splitting_tokenizers:
        segments = list(token_counts.split_at_boundaries(text, tokenizer.boundary, 1))
        assert tokenizer.boundary and [
            sum(tokenizer.lengths(segments))
        ] == tokenizer.lengths([text])


def test_batches_are_balanced_by_byte_size():
    segments = list(enumerate(["é" * 20, "a" * 5, "b" * 45, *["c"] * 120]))
    batches = list(token_counts.batch_by_bytes(segments, 50))
    assert [len("".join(texts).encode()) for _, texts in batches] == [90, 50, 50, 20]
    assert [pair for batch in batches for pair in zip(*batch)] == segments


def test_query_matches_reference_tokenizer(spark, corpus_folder):
    reference_count = make_reference_token_counter(queries.COUNTING_TOKENIZER_FILE)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": (n_tokens := reference_count(text)),
            "over_limit": n_tokens > 512,
        }
        for doc_id, text in read_texts(corpus_folder).items()
    ]
    assert_same_rows(
        collect_as_dicts(queries.document_token_counts(spark, corpus_folder)), expected
    )


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_other_tokenizers_handle_edge_cases_and_empty_input(odd_docs, no_docs, name):
    reference_count = make_reference_token_counter(name)
    path = queries.tokenizer_file(name)
    actual = (
        token_counts.count_tokens(odd_docs, path, segment_chars=50)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert actual == [
        (doc_id, reference_count(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    assert token_counts.count_tokens(no_docs, path).collect() == []
