"""Near-duplicate detection using SimHash and bit-sliced fingerprint comparison.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Each fingerprint is
split into ``max_distance + 2`` bit blocks. Any two within that Hamming distance match on at least
two blocks and share the bucket for that block pair, so no qualifying pair is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenderspark.llm import documents
from tenderspark.llm.batches import align_batches_to_groups
from tenderspark.llm.bit_slices import BITS, find_near_pairs, unpack_bits
from tenderspark.operators.graph import connected_components
from tenderspark.operators.joins import broadcast_if_result_small, skew_safe_join
from tenderspark.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SLICE_SIZE = 4096
SHINGLE_SEED = 42
HASH_BATCH_SIZE = 65_535


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. A text shorter than
    ``shingle_words`` is treated as one shingle. Null texts and texts without words have fingerprint
    zero and are matched like any other. Rows with null IDs are also matched; a component containing
    only such rows has a null ``component_id``. ``slice_size`` bounds how many fingerprints a task
    compares at once and does not affect the result.
    """
    members = _assign_groups(docs, shingle_words, max_distance, slice_size)
    component_ids = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return skew_safe_join(members, component_ids, ["group"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group, choosing the smallest ``doc_id`` (nulls last)."""
    key_counts = (
        _assign_groups(docs, shingle_words, max_distance, SLICE_SIZE)
        .groupBy("group", "key")
        .count()
    )
    first_row = F.min(
        F.struct(F.isnull("key.doc_id").alias("nameless"), "key", "count")
    )
    retained_keys = materialize(
        key_counts.groupBy("group")
        .agg(first_row.alias("first"))
        .select("first.key", "first.count")
    )
    deduplicated_docs = documents.keep_by_keys(
        docs, retained_keys.filter("count > 1")
    ).dropDuplicates(["doc_id", "text"])
    return documents.drop_by_keys(
        docs, key_counts.join(retained_keys.filter("count = 1"), "key", "left_anti")
    ).union(deduplicated_docs)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's ASCII-lowercased shingles as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(encoded_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(encoded_text.as_py(), shingle_words)
                for encoded_text in encoded_texts
            ],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _simhash(encoded_text: bytes, shingle_words: int) -> int:
    words = encoded_text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + HASH_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, slice_size: int
) -> DataFrame:
    """Return ``(key, fingerprint, group)`` for every row, where ``group`` is the component's smallest fingerprint."""
    fingerprint_column = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select_keyed_texts(docs).select("key", fingerprint_column)
    )
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, slice_size
    )
    roots = connected_components(edges).selectExpr("node AS fingerprint", "root")
    members = skew_safe_join(
        fingerprints, broadcast_if_result_small(roots), ["fingerprint"]
    )
    return members.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same components as all pairs of distinct fingerprints within ``max_distance``.

    Buckets larger than ``slice_size`` are split into slices, and each pair of slices forms an
    independently processed tile. Each task emits a spanning forest of its matches, so it outputs
    at most one edge per row.
    """
    masks = _pair_masks(max_distance + 2)
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    bucket_entries = fingerprints.select(
        "fingerprint", F.explode(buckets).alias("bucket")
    )
    skewed_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / slice_size).alias("slices"))
        .filter("slices > 1")
    )
    n_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    return (
        skew_safe_join(
            bucket_entries, broadcast_if_result_small(skewed_buckets), ["bucket"]
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .filter((n_slices == 1) | (F.col("other") != slice_id))
        .select(
            F.xxhash64(
                "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
            ).alias("tile"),
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_edges_in_tiles, radius=max_distance), "a long, b long"
        )
    )


def _pair_masks(n_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of blocks in a fingerprint split into ``n_blocks``."""
    masks = [
        2**end - 2**start
        for start, end in pairwise(
            BITS * block // n_blocks for block in range(n_blocks + 1)
        )
    ]
    return [
        (first + second + 2**63) % 2**64 - 2**63
        for first, second in combinations(masks, 2)
    ]


def _find_edges_in_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(batch))
        for left, right in find_near_pairs(
            fingerprints.view(np.uint64), np.searchsorted(tiles, tiles, "right"), radius
        ):
            roots = _union_roots(roots, left, right)
        is_non_root = roots != np.arange(len(batch))
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each ``(left, right)`` pair and return the root of every node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
