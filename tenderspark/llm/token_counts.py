"""Count tokens with the tokenizer's native library, using Arrow UDFs that return only the counts.

Tokenization needs many times the memory of its input, so long texts are split at boundaries that
preserve the token count, and the segments are encoded in batches of roughly equal byte size. The same
boundaries split each batch into words, and only words missing from the worker's cache are tokenized.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenderspark.llm import documents
from tenderspark.llm.sharing import broadcast_with_code

SEGMENT_CHARS = 8192
BATCH_BYTES = 256 * 1024
MAX_CACHED_CHARS = 6_000_000

# The byte-level pre-tokenizer always splits at whitespace after text, and at punctuation after a letter or digit.
BYTE_LEVEL_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \n])|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])(?=[,.;:!?+/、。，])"
)
# The space between two words can be dropped because SentencePiece prepends one to every input.
SENTENCEPIECE_BOUNDARY = re.compile(r"(?<=\w) (?=\w)")


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` ``.json`` file. ``boundary`` is None unless its config makes splitting safe."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(self.tokenizer.to_str())
        byte_level_config = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        preserves_added_tokens = not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or BYTE_LEVEL_BOUNDARY.search(token["content"])
            for token in config["added_tokens"]
        )
        is_plain_byte_level = (
            byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
            and not config["normalizer"]
        )
        self.boundary = (
            BYTE_LEVEL_BOUNDARY
            if is_plain_byte_level and preserves_added_tokens
            else None
        )

    def lengths(self, texts: list[str]) -> list[int]:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return list(
            map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece ``.model`` file.

    ``boundary`` is None if the model has multi-word tokens or does not prepend a space to its input.
    """

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        can_split = self.processor.normalize("a") == "▁a" and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )
        self.boundary = SENTENCEPIECE_BOUNDARY if can_split else None

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.processor.encode(texts, num_threads=1)))


class CachingTokenCounter:
    """Tokenizer wrapper that caches token counts per word and encodes only cache misses."""

    def __init__(self, tokenizer: JsonTokenizer | SentencePieceTokenizer):
        self.tokenizer = tokenizer
        self.boundary = tokenizer.boundary
        self.known: dict[str, int] = {}
        self.known_chars = 0

    def lengths(self, texts: list[str]) -> list[int]:
        if self.known_chars > MAX_CACHED_CHARS:
            self.known, self.known_chars = {}, 0
        words_per_text = [
            self.boundary.split(text) if self.boundary else [text] for text in texts
        ]
        uncached_words = list(set().union(*words_per_text).difference(self.known))
        self.known.update(zip(uncached_words, self.tokenizer.lengths(uncached_words)))
        self.known_chars += sum(map(len, uncached_words))
        return [sum(map(self.known.__getitem__, words)) for words in words_per_text]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    segment_chars: int = SEGMENT_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each document's UTF-8 size (``n_bytes``) and full-text token count (``n_tokens``).

    No truncation or padding is applied and no special tokens are added. Special tokens within a text
    get the library's default handling. Null and empty texts have zero tokens. ``segment_chars`` and
    ``batch_bytes`` do not affect the result. Executors do not need access to the tokenizer file.
    """
    tokenizer_cls = (
        SentencePieceTokenizer if tokenizer_path.endswith(".model") else JsonTokenizer
    )
    broadcast_counter = broadcast_with_code(
        docs.sparkSession, CachingTokenCounter(tokenizer_cls(tokenizer_path))
    )

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counter = broadcast_counter.value
        totals = np.zeros(len(texts), np.int64)
        segments = (
            (row_index, segment)
            for row_index, text in enumerate(texts)
            for segment in split_at_boundaries(
                text.as_py(), counter.boundary, segment_chars
            )
        )
        for row_indices, batch in batch_by_bytes(segments, batch_bytes):
            np.add.at(totals, row_indices, counter.lengths(batch))
        return pa.array(totals)

    return documents.texts(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    )


def split_at_boundaries(
    text: str, boundary: re.Pattern | None, segment_chars: int
) -> Iterator[str]:
    """Split text at the first boundary after every ``segment_chars`` characters, or yield it whole if there is none."""
    start = 0
    while boundary and (match := boundary.search(text, start + segment_chars)):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def batch_by_bytes(
    segments: Iterable[tuple[int, str]], batch_bytes: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Group ``(row_index, text)`` segments into batches, flushing each batch once it reaches ``batch_bytes``."""
    row_indices, texts, buffered_bytes = [], [], 0
    for row_index, text in segments:
        row_indices.append(row_index)
        texts.append(text)
        buffered_bytes += len(text.encode())
        if buffered_bytes >= batch_bytes:
            yield row_indices, texts
            row_indices, texts, buffered_bytes = [], [], 0
    if row_indices:
        yield row_indices, texts
