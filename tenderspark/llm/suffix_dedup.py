"""Exact substring deduplication across a corpus, using a distributed sparse suffix array.

Each window of ``min_bytes`` bytes has an *anchor*: its minimizer, or fixed-size substring with the
lowest hash. Equal windows have equal anchors at the same offset, so only suffixes that start at
anchors need sorting. Consecutive windows that share an anchor form a *passage*.

1. Split texts into passages. Drop those whose anchor is unique in the corpus, as they cannot repeat.
2. Count and deduplicate passages, so each one's bytes are shuffled once, partitioned by anchor.
3. In each task, build forward and reversed suffix arrays at the anchors. Adjacent entries in the
   two arrays determine how far a duplicate extends in each direction.
4. To avoid overloading one task, handle skewed anchors (too many distinct passages) recursively:
   treat their passages as texts and use longer anchors. The final anchor size is the whole window.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tenderspark.functions.arrays import let, coalesce_to_empty
from tenderspark.llm import documents
from tenderspark.llm.batches import flat_map_by_key, align_batches_to_groups
from tenderspark.llm.suffix_array import SuffixArray
from tenderspark.operators.joins import skew_safe_join
from tenderspark.session import setting
from tenderspark.storage import materialize

MIN_BYTES = 400
PASSAGES_PER_ANCHOR = 512
ANCHOR_SHARES = (0.32, 0.96, 1.0)
WINDOW_BATCH_SIZE = 2**16
DIGEST_BYTES = 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# ``lead`` is the anchor's byte offset from ``start``. In periodic text, the passage repeats up to ``start + stretch``.
PASSAGE_SCHEMA = "anchor long, digest binary, start int, stretch int, length int, lead int, copies long"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Return each document's UTF-8 length (``n_bytes``), sorted ``removed`` byte spans and remaining bytes (``kept``).

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere in
    the input: in another row (including a duplicate row) or in the same text (including overlaps).
    All occurrences are removed, so no tie-breaking is needed. Shorter, empty and null texts have
    nothing removed. A span may end inside a multibyte character. ``passages_per_anchor`` bounds the
    group size within a task and does not affect the result.
    """
    texts = documents.select_keyed_texts(docs)
    encoded_texts = texts.select(
        "key",
        F.col("text").cast("binary").alias("body"),
        F.lit(1).cast("long").alias("copies"),
    )
    anchor_sizes = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in ANCHOR_SHARES}
    )
    spans = _materialize_and_clean_shuffle(
        documents.merge_spans(
            _find_duplicate_spans(
                encoded_texts, min_bytes, anchor_sizes, passages_per_anchor
            )
        )
    )
    return skew_safe_join(texts, spans.hint("shuffle_hash"), ["key"]).select(
        "key.doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        coalesce_to_empty("spans").alias("removed"),
        documents.replace_spans(F.col("text"), F.col("spans"), lambda span: F.lit(""))
        .cast("binary")
        .alias("kept"),
    )


def _materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize to shared storage and delete shuffle files immediately, so they do not accumulate across steps."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def _find_duplicate_spans(
    encoded_texts: DataFrame,
    min_bytes: int,
    anchor_sizes: Sequence[int],
    max_passages: int,
) -> DataFrame:
    """Return possibly overlapping spans ``(key, start, end)`` of duplicate substrings in rows ``(key, body, copies)``."""
    anchor_size, *remaining_sizes = anchor_sizes
    size_kwargs = {"min_bytes": min_bytes, "anchor_size": anchor_size}
    occurrences = _materialize_and_clean_shuffle(
        flat_map_by_key(
            encoded_texts, partial(_split_into_passages, **size_kwargs), PASSAGE_SCHEMA
        )
    )
    duplicate_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    occurrences = _materialize_and_clean_shuffle(
        skew_safe_join(
            occurrences, duplicate_anchors.hint("shuffle_hash"), ["anchor"], "left_semi"
        )
    )

    passages = _materialize_and_clean_shuffle(
        _deduplicate_passages(occurrences, encoded_texts)
    )
    should_defer = (F.col("passages") > max_passages) & F.lit(bool(remaining_sizes))
    duplicate_spans = (
        passages.filter(~should_defer)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_passage_duplicate_spans, **size_kwargs),
            "key binary, start int, end int",
        )
    )
    skewed_passages = passages.filter(should_defer).select(
        F.col("digest").alias("key"), "body", "copies"
    )
    if not skewed_passages.isEmpty():
        duplicate_spans = duplicate_spans.union(
            _find_duplicate_spans(
                skewed_passages, min_bytes, remaining_sizes, max_passages
            )
        )

    duplicate_spans = duplicate_spans.selectExpr(
        "key AS digest", "start AS repeat_start", "end AS repeat_end"
    )
    return (
        skew_safe_join(occurrences, duplicate_spans, ["digest"], "inner")
        .selectExpr(
            "key",
            "start + repeat_start AS start",
            "start + stretch + repeat_end AS end",
        )
        .distinct()
    )


def _deduplicate_passages(
    occurrences: DataFrame, encoded_texts: DataFrame
) -> DataFrame:
    """Return one row per passage with its ``body``, total ``copies`` and its anchor's count of distinct ``passages``."""
    passages = occurrences.groupBy("anchor", "digest", "length", "lead").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    passage_counts = occurrences.groupBy("anchor").agg(
        F.count_distinct("digest").alias("passages")
    )
    passages_by_source = (
        skew_safe_join(passages, passage_counts, ["anchor"])
        .groupBy("place.key")
        .agg(
            F.expr(
                "collect_list(struct(anchor, digest, lead, copies, passages, place.start, length)) AS cuts"
            )
        )
    )
    # Duplicate rows share a key, so deduplicate to avoid emitting a passage more than once.
    sources = (
        encoded_texts.select("key", "body")
        .join(passages_by_source.hint("shuffle_hash"), "key")
        .dropDuplicates(["key"])
    )

    def extract_passages(body):
        return F.transform(
            "cuts",
            lambda passage: passage.withField(
                "body", F.substr(body, passage["start"] + 1, passage["length"])
            ),
        )

    return sources.select(F.inline_outer(let("body", extract_passages))).drop(
        "start", "length"
    )


def _split_into_passages(
    body: bytes, copies: int, min_bytes: int, anchor_size: int
) -> Iterator[tuple]:
    """Yield a text's passages as ``PASSAGE_SCHEMA`` rows. Every window belongs to exactly one passage."""
    for offset in range(0, len(body) - min_bytes + 1, WINDOW_BATCH_SIZE):
        block = body[offset : offset + WINDOW_BATCH_SIZE + min_bytes - 1]
        anchor_offsets = _anchor_positions(block, min_bytes, anchor_size)
        starts = np.flatnonzero(np.diff(anchor_offsets, prepend=-1))
        ends = np.append(starts[1:], len(anchor_offsets)) + min_bytes - 1
        spans = zip(starts.tolist(), ends.tolist(), anchor_offsets[starts].tolist())
        for passage, occurrences in groupby(
            spans, lambda span: block[span[0] : span[1]]
        ):
            (start, _, anchor_offset), *duplicates = occurrences
            anchor_hash = (
                xxh3_64_intdigest(block[anchor_offset : anchor_offset + anchor_size])
                - 2**63
            )
            last_repeat_offset = duplicates[-1][0] - start if duplicates else 0
            digest = sha256(passage).digest()[:DIGEST_BYTES]
            yield anchor_hash, digest, offset + start, last_repeat_offset, len(
                passage
            ), anchor_offset - start, copies * (1 + len(duplicates))


def _anchor_positions(block: bytes, min_bytes: int, anchor_size: int) -> np.ndarray:
    """Return the start offset of each window's lowest-hash substring, choosing the leftmost on ties."""
    hashes = np.frombuffer(block, np.uint8).astype(np.uint64)
    for step in _doubling_steps(anchor_size):
        left = hashes[:-step] * HASH_MULTIPLIER
        hashes = (left ^ (left >> 29)) + hashes[step:]
    minimizers = (hashes * HASH_MULTIPLIER >> 32 << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(min_bytes - anchor_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers.astype(np.uint32).astype(np.int64)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one position to ``width`` by repeated doubling."""
    current_width = 1
    while step := min(current_width, width - current_width):
        yield step
        current_width += step


def _find_passage_duplicate_spans(
    batches: Iterable[pa.RecordBatch], min_bytes: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's duplicate span, if any. Its duplicate windows all contain the anchor, so they form one span."""
    for batch in align_batches_to_groups(batches, "anchor"):
        passages = list(zip(batch["body"].to_pylist(), batch["lead"].to_pylist()))
        # One extra entry is enough to represent all duplicates of a passage.
        passages += [
            passages[index] for index in np.flatnonzero(batch["copies"].to_numpy() > 1)
        ]
        forward = SuffixArray(
            [body[anchor_offset:] for body, anchor_offset in passages]
        )
        backward = SuffixArray(
            [
                body[: anchor_offset + anchor_size][::-1]
                for body, anchor_offset in passages
            ]
        )
        forward_lengths, backward_lengths = (
            np.array(
                [
                    _longest_qualifying_match(
                        index, *suffix_arrays, min_bytes + anchor_size
                    )
                    for index in range(len(batch))
                ],
                np.int32,
            )
            for suffix_arrays in ((forward, backward), (backward, forward))
        )
        anchor_offsets = batch["lead"].to_numpy()
        spans = pa.record_batch(
            {
                "key": batch["digest"],
                "start": anchor_offsets + anchor_size - backward_lengths,
                "end": anchor_offsets + forward_lengths,
            }
        )
        yield spans.filter(forward_lengths > 0)


def _longest_qualifying_match(
    suffix_index: int,
    suffix_array: SuffixArray,
    opposite_array: SuffixArray,
    min_total_length: int,
) -> int:
    """Return the longest match length in ``suffix_array``, or 0 if no passage qualifies.

    A passage qualifies if its match lengths in both directions sum to at least ``min_total_length``.
    """
    best_length = 0
    min_length = min_total_length - opposite_array.longest_match(suffix_index)
    for direction in (-1, 1):
        for neighbour_index, length in suffix_array.neighbours(suffix_index, direction):
            if length < min_length or length <= best_length:
                break
            if opposite_array.suffixes[neighbour_index].startswith(
                opposite_array.suffixes[suffix_index][: min_total_length - length]
            ):
                best_length = length
                break
    return best_length
