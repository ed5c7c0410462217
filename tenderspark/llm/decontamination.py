"""Benchmark contamination detection using n-gram seeding and Smith-Waterman alignment.

1. Use each item's shortest n-grams as seeds. If a single seed would be enough for a match, scan the
   corpus to count its distinct contexts and keep only the rare seeds.
2. Scan the corpus for seeds and join the hits to items to get candidate passages.
3. Align each candidate that shares enough words with its item. Word-level alignment tolerates edits.

Texts are compared as case-folded words, ignoring punctuation. Tasks prefilter n-grams with a
fixed-size bitset, so the benchmark itself is never broadcast and can be arbitrarily large.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.arrays import coalesce_to_empty
from tenderspark.llm import documents
from tenderspark.llm.batches import slice_batches_by_bytes
from tenderspark.operators.joins import broadcast_if_result_small, skew_safe_join
from tenderspark.storage import materialize

# Character classes. Chinese and Japanese are written without spaces, so each of their characters counts as a word.
SEPARATOR, LETTER, WHOLE_WORD = 0, 1, 2
CHARACTER_KINDS = np.array([chr(code).isalnum() for code in range(0x20001)], np.uint8)
CHARACTER_KINDS[0x3040:0xA000] *= WHOLE_WORD
CHARACTER_KINDS[0x20000] = WHOLE_WORD
LETTER_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0x2545F4914F6CDD1D
# Word offsets of the context window, relative to the n-gram's first word, and their multipliers in the context hash.
CONTEXT = np.arange(-3, 7)
CONTEXT_FACTORS = np.full(len(CONTEXT), WORD_BASE).cumprod()
# Bytes of text hashed per call: large enough to amortize call overhead, small enough to fit in the CPU cache.
PROBE_BYTES = 64 * 1024

Sizes = tuple[int, ...]

MATCH, MISMATCH, GAP = 2, -1, -1
ALIGNMENT = pa.struct(
    [
        ("score", pa.float64()),
        ("item_id", pa.int64()),
        ("first_word", pa.int32()),
        ("end_word", pa.int32()),
    ]
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and seed selection settings.

    Alignment scores are normalized by the score of an exact copy of the item, capped at ``full_words``
    words. The default threshold accepts half an item, or an item with a third of its words replaced.
    Items under ``min_item_words`` are too short to distinguish edited copies from chance overlap. They
    must match in full, and are skipped as common phrases if they occur in over ``rare_count`` contexts.

    Every n-gram of the smallest size in ``seed_sizes`` is a seed, regardless of its frequency. A copy
    with one such n-gram intact is therefore found independently of the rest of the corpus and benchmark.

    If ``min_score`` is low enough for one such n-gram to reach it, only frequency separates copies from
    common phrases. The seed at each offset is then the shortest n-gram in ``seed_sizes`` that occurs in
    at most ``rare_count`` distinct corpus contexts, falling back to the longest.
    """

    min_score: float = 0.5
    full_words: int = 100
    min_item_words: int = 8
    seed_sizes: Sizes = (3, 4, 6)
    rare_count: int = 100
    filter_bits: int = 2**26


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``matches`` against benchmark ``(item_id, text)`` rows, by descending score, then id.

    Each match has a ``score``, an ``item_id`` and the aligned word range in the document. Items with
    identical words are deduplicated, keeping the smallest id. Null and empty texts never match.
    """
    doc_matches = documents.join_findings(docs, _find_matches(docs, benchmark, config))
    return doc_matches.withColumn("matches", coalesce_to_empty("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents for which :func:`find_contamination` reports a match."""
    return documents.drop_by_keys(docs, _find_matches(docs, benchmark, config))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = materialize(_hash_benchmark_items(benchmark, config))
    seeds = materialize(_select_seeds(items, docs, config))
    texts = documents.select_keyed_texts(docs)
    hits = texts.mapInArrow(
        partial(
            _locate_ngrams,
            wanted=_build_bitset_filter(seeds, config),
            sizes=_collect_ngram_sizes(seeds),
        ),
        f"key {texts.schema['key'].dataType.simpleString()}, ngram long, position long",
    )
    candidates = materialize(
        hits.join(broadcast_if_result_small(seeds), "ngram")
        .groupBy("key", "item")
        .agg(
            F.sort_array(F.collect_set(F.col("position") - F.col("offset"))).alias(
                "origins"
            )
        )
        .join(broadcast_if_result_small(items.drop("ngrams")), "item")
        .groupBy("key")
        .agg(F.collect_list(F.struct("item_id", "words", "origins")).alias("items"))
    )

    @F.arrow_udf(
        "array<struct<score: double, item_id: long, first_word: int, end_word: int>>"
    )
    def align_udf(passages: pa.Array, item_lists: pa.Array) -> pa.Array:
        matches = [
            _align_items(text.as_py(), doc_items.as_py(), config)
            for text, doc_items in zip(passages, item_lists)
        ]
        return pa.array(matches, pa.list_(ALIGNMENT))

    candidate_docs = (
        documents.select_keyed_texts(documents.keep_by_keys(docs, candidates))
        .dropDuplicates(["key"])
        .join(candidates, "key")
    )
    # Materialize before filtering, otherwise the filter would evaluate the alignment UDF a second time.
    return materialize(
        candidate_docs.select("key", align_udf("text", "items").alias("matches"))
    ).filter("size(matches) > 0")


def _hash_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return deduplicated items with their hashed ``words`` and hashed ``ngrams`` for each seed size."""

    def get_seed_sizes(words: np.ndarray) -> Sizes:
        return (
            config.seed_sizes if len(words) >= config.min_item_words else (len(words),)
        )

    @F.arrow_udf("struct<words: array<long>, ngrams: array<array<long>>>")
    def hash_udf(item_texts: pa.Array) -> pa.Array:
        word_hashes = [_hash_words(text) for text in item_texts.to_pylist()]
        array_type = pa.list_(pa.int64())
        ngrams = pa.array(
            [list(_hash_ngrams(words, get_seed_sizes(words))) for words in word_hashes],
            pa.list_(array_type),
        )
        return pa.StructArray.from_arrays(
            [pa.array(word_hashes, array_type), ngrams], ["words", "ngrams"]
        )

    return (
        benchmark.select(
            "item_id", hash_udf(documents.sanitize_text(benchmark)).alias("hashes")
        )
        .groupBy("hashes.words", "hashes.ngrams")
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .filter(F.size("words") > 0)
        .withColumn("item", F.xxhash64("words"))
    )


def _select_seeds(items: DataFrame, docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``(item, size, offset, ngram)`` for each seed. See :class:`MatchConfig` for the selection rules."""
    min_size = min(config.seed_sizes)
    needs_rare_seeds = (
        min_size / F.least(F.size("words"), F.lit(config.full_words))
        >= config.min_score
    )
    needs_rare_seeds |= F.size("words") < config.min_item_words
    seeds = (
        _explode_ngrams(items.filter(~needs_rare_seeds))
        .filter(F.col("size") == min_size)
        .drop("item_words")
    )
    candidates = _explode_ngrams(items.filter(needs_rare_seeds))
    return (
        seeds
        if candidates.isEmpty()
        else seeds.unionByName(_select_rare_seeds(candidates, docs, config))
    )


def _explode_ngrams(items: DataFrame) -> DataFrame:
    by_size = items.select(
        "item", F.size("words").alias("item_words"), F.explode("ngrams").alias("ngrams")
    )
    with_size = by_size.withColumn("size", F.col("item_words") - F.size("ngrams") + 1)
    return with_size.select(
        "item", "item_words", "size", F.posexplode("ngrams").alias("offset", "ngram")
    )


def _collect_ngram_sizes(ngrams: DataFrame) -> Sizes:
    """Collect the distinct n-gram sizes. With no n-grams the bitset is empty, so the fallback size is arbitrary."""
    return tuple(ngrams.select(F.collect_set("size")).first()[0]) or (1,)


def _select_rare_seeds(
    ngrams: DataFrame, docs: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select the shortest rare n-gram at each item offset, falling back to the longest unless the item is short."""
    find_contexts = partial(
        _ngram_contexts,
        wanted=_build_bitset_filter(ngrams, config),
        sizes=_collect_ngram_sizes(ngrams),
    )
    contexts = documents.texts(docs).mapInArrow(
        find_contexts, "ngram long, context long"
    )
    # The HLL sketch stores its first few hundred values individually and stays small for very frequent phrases.
    context_counts = contexts.groupBy("ngram").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("context")).alias("in_corpus")
    )
    is_fallback = (F.col("size") == max(config.seed_sizes)) & (
        F.col("item_words") >= config.min_item_words
    )
    return (
        skew_safe_join(ngrams, context_counts, ["ngram"])
        .filter((F.zeroifnull("in_corpus") <= config.rare_count) | is_fallback)
        .groupBy("item", "offset")
        .agg(F.min("size").alias("size"), F.min_by("ngram", "size").alias("ngram"))
    )


def _build_bitset_filter(ngrams: DataFrame, config: MatchConfig) -> Broadcast:
    """Build and broadcast an n-gram bitset of ``filter_bits`` bits. Downstream joins drop its false positives."""
    bitset = np.zeros(config.filter_bits // 64, np.int64)
    slot = F.pmod(F.shiftright("ngram", 6), len(bitset)).alias("slot")
    slot_masks = (
        ngrams.groupBy(slot)
        .agg(F.expr("bit_or(shiftleft(1L, int(ngram & 63))) AS bits"))
        .toArrow()
    )
    bitset[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(bitset)


def _hash_words(text: str) -> np.ndarray:
    return _hash_texts([text])[0]


def _hash_texts(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets of the text boundaries within it.

    Uses a polynomial hash: characters are weighted by position, and each sum is rebased to the start of its word.
    """
    casefolded = [f" {text.casefold()}" for text in texts]
    codes = np.frombuffer("".join(casefolded).encode("utf-32-le"), np.uint32)
    kinds = CHARACTER_KINDS.take(codes, mode="clip")
    starts = (
        np.flatnonzero(
            (kinds[1:] == WHOLE_WORD) | (kinds[1:] == LETTER) & (kinds[:-1] != LETTER)
        )
        + 1
    )
    powers, inverses = (
        np.full(len(codes), pow(LETTER_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    hashes = (
        np.add.reduceat(codes * (kinds != SEPARATOR) * powers, starts)
        * inverses[starts - 1]
    )
    return (hashes ^ (hashes >> 32)).view(np.int64), np.searchsorted(
        starts, np.cumsum([0, *map(len, casefolded)])
    )


def _hash_ngrams(words: np.ndarray, sizes: Sizes) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every position, one array per size in ascending order."""
    hashes = words
    for size in range(1, max(sizes) + 1):
        if size in sizes:
            yield hashes
        hashes = hashes[:-1] * WORD_BASE + words[size:]


class _NgramHits(NamedTuple):
    """N-gram hits with their row indices and positions in the flat ``words`` array, which ``bounds`` splits by text."""

    ngrams: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def _probe(texts: pa.Array, bitset: np.ndarray, sizes: Sizes) -> _NgramHits:
    """Return the n-grams that pass the bitset filter, excluding those that cross a text boundary."""
    words, bounds = _hash_texts(texts.to_pylist())
    hits = []
    for size, ngrams in zip(sorted(sizes), _hash_ngrams(words, sizes)):
        positions = np.flatnonzero(
            bitset[(ngrams >> 6) % len(bitset)] >> (ngrams & 63) & 1
        )
        rows = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + size <= bounds[rows + 1]
        hits.append(
            (ngrams[positions[in_bounds]], rows[in_bounds], positions[in_bounds])
        )
    return _NgramHits(*map(np.concatenate, zip(*hits)), words, bounds)


def _ngram_contexts(
    batches: Iterable[pa.RecordBatch], wanted: Broadcast, sizes: Sizes
) -> Iterator[pa.RecordBatch]:
    """Yield batches of n-grams that pass the ``wanted`` bitset, each with a hash of its context.

    Contexts are padded with the document id, so a phrase that is the entire text of many documents is not rare.
    """
    for batch in slice_batches_by_bytes(batches, "text", PROBE_BYTES):
        hits = _probe(batch["text"], wanted.value, sizes)
        rows = hits.rows[:, None]
        positions = hits.places[:, None] + CONTEXT
        in_bounds = (hits.bounds[rows] <= positions) & (
            positions < hits.bounds[rows + 1]
        )
        words = np.where(
            in_bounds,
            hits.words.take(positions, mode="clip"),
            batch["doc_id"].fill_null(0).to_numpy()[rows],
        )
        yield pa.record_batch(
            {"ngram": hits.ngrams, "context": words @ CONTEXT_FACTORS}
        )


def _locate_ngrams(
    batches: Iterable[pa.RecordBatch], wanted: Broadcast, sizes: Sizes
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "text", PROBE_BYTES):
        hits = _probe(batch["text"], wanted.value, sizes)
        positions = hits.places - hits.bounds[hits.rows]
        yield pa.record_batch(
            {
                "key": batch["key"].take(hits.rows),
                "ngram": hits.ngrams,
                "position": positions,
            }
        )


def _align_items(text: str, items: list[dict], config: MatchConfig) -> list[tuple]:
    """Return the best alignment of each item that reaches ``min_score``, as ``ALIGNMENT`` rows."""
    words, matches = _hash_words(text), []
    for item in items:
        best = (0, 0, 0)
        full_score = MATCH * min(len(item["words"]), config.full_words)
        for start, end in _candidate_ranges(item["origins"], len(item["words"])):
            if (
                alignment_upper_bound(item["words"], set(words[start:end].tolist()))
                / full_score
                < config.min_score
            ):
                continue
            raw_score, match_start, match_end = smith_waterman(
                item["words"], words[start:end]
            )
            if raw_score > best[0]:
                best = (raw_score, start + match_start, start + match_end)
        score = min(1.0, best[0] / full_score)
        if score >= config.min_score:
            matches.append((score, item["item_id"], *best[1:]))
    return sorted(matches, key=lambda match: (-match[0], match[1] is None, match[1:]))


def _candidate_ranges(origins: list[int], item_length: int) -> list[list[int]]:
    """Return merged word ranges for an item's candidate start positions, padded by its length on both sides."""
    ranges = []
    for origin in origins:
        start = max(0, origin - item_length)
        end = origin + 2 * item_length
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return ranges


def alignment_upper_bound(item: Iterable[int], passage_words: set[int]) -> int:
    """Return a cheap upper bound on the alignment score by assuming that every shared word aligns."""
    best_score = running_score = 0
    for word in item:
        running_score = max(
            0, running_score + (MATCH if word in passage_words else max(MISMATCH, GAP))
        )
        best_score = max(best_score, running_score)
    return best_score


def smith_waterman(item: Iterable[int], passage: np.ndarray) -> tuple[int, int, int]:
    """Return ``(score, start, end)`` for the best local alignment of the item within the passage.

    Each cell packs its score into the high 32 bits and its start column into the low 32 bits, so a
    maximum propagates both. Gaps within a row use a cumulative maximum, which vectorizes the row.
    """
    score_unit = 2**32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP * score_unit
    row = best = initial_row
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_unit, MISMATCH * score_unit
        )
        row = np.maximum(initial_row, row + GAP * score_unit)
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best // score_unit))
    return *divmod(int(best[end]), score_unit), end
