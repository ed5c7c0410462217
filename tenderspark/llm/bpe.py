"""Byte-level BPE as a tree reduction: encode each half independently, then combine the results.

Encodings form a monoid: combining two gives the encoding of the concatenated text. A window around
the boundary is re-encoded and doubled until everything outside it is guaranteed not to change. This
applies both to the *pieces* (pre-tokens) produced by the split pattern and to the tokens of a long piece.
Token ids match tiktoken's, and long pieces do not take quadratic time.
"""

import base64
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import accumulate, pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from tenderspark.llm import documents
from tenderspark.llm.batches import slice_batches_by_bytes
from tenderspark.llm.merges import ID_TYPE, Merger, join_tokens
from tenderspark.llm.sharing import broadcast_with_code

# The GPT-2 pre-tokenization pattern. It has no lookbehind and looks at most two characters past the end of a match.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Appending text can therefore change at most this many trailing pieces.
OPEN_PIECES = 2
# ASCII version of the split pattern for the faster ``re`` engine, which lacks Unicode property classes.
ASCII_SPLIT_PATTERN = re.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?\d+| ?[^\sA-Za-z\d]+|\s+(?!\S)|\s+""",
    re.A,
)

LEAF_CHARS = 2048
LEAF_TOKENS = 2048
SHORT_PIECE_LENGTH = 32
PIECE_CACHE_SIZE = 300_000
TEXT_BATCH_BYTES = 1024 * 1024

Piece = bytes | str
Whole = TypeVar("Whole", bound=Sequence)
Result = TypeVar("Result")


def reduce_tree(
    items: Whole,
    leaf_size: int,
    map_leaf: Callable[[Whole], Result],
    combine: Callable[[Result, Result], Result],
) -> Result:
    """Recursively split a sequence in half, apply ``map_leaf`` to each leaf and combine the results."""
    if len(items) <= leaf_size:
        return map_leaf(items)
    mid = len(items) // 2
    return combine(
        reduce_tree(items[:mid], leaf_size, map_leaf, combine),
        reduce_tree(items[mid:], leaf_size, map_leaf, combine),
    )


class Codec:
    """BPE encoder and decoder backed by a table of merge ranks.

    During reduction, cached pieces are represented by their packed ids. Uncached pieces remain text
    until the root is reached, because combining halves may still change them. Short uncached pieces are
    then merged in one batch across texts, while each long piece gets its own tree reduction.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        leaf_chars: int = LEAF_CHARS,
        short_piece: int = SHORT_PIECE_LENGTH,
    ):
        self.merger = Merger(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.leaf_chars = leaf_chars
        self.short_piece = short_piece
        self.too_new = _letters_unknown_to_tiktoken()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return the token ids for each text."""
        encodings = [
            reduce_tree(text, self.leaf_chars, self._encode_leaf, self._join_pieces)
            for text in texts
        ]
        newly_encoded = self._encode_pieces(
            {piece for piece in set().union(*encodings) if type(piece) is str}
        )
        return [
            np.frombuffer(b"".join(map(newly_encoded.get, pieces, pieces)), ID_TYPE)
            for pieces in encodings
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. Raise ``KeyError`` if an id is not in the vocabulary."""
        return reduce_tree(ids, LEAF_TOKENS, self._decode_leaf, bytes.__add__)

    def _decode_leaf(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _encode_leaf(self, text: str) -> list[Piece]:
        pieces = self._split(text)
        return list(map(self.known.get, pieces, pieces))

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_SPLIT_PATTERN.findall(text)
        if self.too_new.isdisjoint(text):
            return SPLIT_PATTERN.findall(text)
        masked_text = "".join(
            "?" if character in self.too_new else character for character in text
        )
        offsets = accumulate(map(len, SPLIT_PATTERN.findall(masked_text)), initial=0)
        return [text[start:end] for start, end in pairwise(offsets)]

    def _text_of(self, piece: Piece) -> str:
        return (
            self._decode_leaf(np.frombuffer(piece, ID_TYPE)).decode()
            if type(piece) is bytes
            else piece
        )

    def _join_pieces(self, left: list[Piece], right: list[Piece]) -> list[Piece]:
        """Concatenate two piece lists, re-splitting a growing boundary window until its trailing pieces are unchanged.

        The splits then align with ``right``. Splitting never looks behind, so the rest of ``right`` remains valid.
        """
        width = 2 * OPEN_PIECES
        while True:
            window = self._encode_leaf(
                "".join(map(self._text_of, left[-OPEN_PIECES:] + right[:width]))
            )
            if (
                width >= len(right)
                or window[-OPEN_PIECES:] == right[width - OPEN_PIECES : width]
            ):
                return left[:-OPEN_PIECES] + window + right[width:]
            width *= 2

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Return the packed token ids for each piece. Pieces already in the vocabulary skip BPE merging."""
        ranks = self.merger.ranks
        short_pieces = {}
        encoded = {}
        for piece, piece_bytes in zip(pieces, map(str.encode, pieces)):
            if piece_bytes in ranks:
                encoded[piece] = np.array(ranks[piece_bytes], ID_TYPE).tobytes()
            elif len(piece_bytes) <= self.short_piece:
                short_pieces[piece] = piece_bytes
            else:
                # Memoize merges: windows only grow large in periodic text, where the same windows recur.
                cached_merge = cache(self.merger.merge)
                tokens = reduce_tree(
                    piece_bytes,
                    self.short_piece,
                    cached_merge,
                    partial(join_tokens, cached_merge),
                )
                encoded[piece] = np.array(
                    [ranks[token] for token in tokens], ID_TYPE
                ).tobytes()
        encoded.update(
            zip(short_pieces, self.merger.merge_many(list(short_pieces.values())))
        )
        if len(self.known) > PIECE_CACHE_SIZE:
            self.known.clear()
        self.known.update(
            item for item in encoded.items() if len(item[0]) <= self.short_piece
        )
        return encoded


def _letters_unknown_to_tiktoken() -> frozenset[str]:
    """Return letters and numbers that tiktoken splits as symbols because they are newer than its Unicode version."""
    alphanumeric_pattern = r"[\p{L}\p{N}]"
    characters = regex.findall(alphanumeric_pattern, "".join(map(chr, range(0x40000))))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe",
        pat_str=alphanumeric_pattern,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return frozenset(characters) - frozenset(
        bytes(probe.encode_ordinary("".join(characters))).decode()
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read merge ranks from a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def load_codec(spark: SparkSession, path: str) -> Broadcast:
    """Load a vocabulary and broadcast its codec, so executors do not need access to the file."""
    return broadcast_with_code(spark, Codec(read_ranks(path)))


def encode(
    docs_df: DataFrame,
    codec: Broadcast,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Tokenize each document, returning the ``keep`` columns, ``ids`` without special tokens, and ``decoded`` bytes.

    Ids are an array or, if ``packed``, little-endian 32-bit integers as stored in training shards. Null or
    empty text produces no ids. Decoding in the same pass lets a job verify that the round trip is lossless.
    """
    input_df = docs_df.select(
        F.struct(*keep).alias("kept"), documents.sanitize_text(docs_df).alias("text")
    )
    ids_type = BinaryType() if packed else ArrayType(IntegerType())

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", TEXT_BATCH_BYTES):
            encoded = codec.value.encode(batch["text"].to_pylist())
            ids = pa.array(
                [token_ids.tobytes() for token_ids in encoded] if packed else encoded
            )
            decoded = pa.array(map(codec.value.decode, encoded), pa.binary())
            yield pa.record_batch(
                {"kept": batch["kept"], "ids": ids, "decoded": decoded}
            )

    schema = (
        StructType([input_df.schema["kept"]])
        .add("ids", ids_type)
        .add("decoded", BinaryType())
    )
    return input_df.mapInArrow(encode_batches, schema).select(
        "kept.*", "ids", "decoded"
    )


def decode(ids: Column, codec: Broadcast) -> Column:
    """Decode a column of token ids to bytes, preserving nulls. A partial encoding may not decode to valid UTF-8."""

    @F.arrow_udf("binary")
    def bpe_decode(rows: pa.Array) -> pa.Array:
        decoded = [
            codec.value.decode(row.values.to_numpy()) if row.is_valid else None
            for row in rows
        ]
        return pa.array(decoded, pa.binary())

    return bpe_decode(ids)
