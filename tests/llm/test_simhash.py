import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tenderspark.llm import bit_slices, queries, simhash
from tests.comparing import collect_as_dicts, assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_texts,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_duplicate_components(fingerprints, radius: int = 4) -> dict:
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= radius
        ),
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def generate_similar_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints by flipping a few random bits of earlier ones."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            rng.choice(fingerprints[-40:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return list(dict.fromkeys(fingerprints))


def test_query_matches_all_pairs_comparison(spark, corpus_folder):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_texts(corpus_folder).items()
    }
    components = find_near_duplicate_components(set(fingerprints.values()))
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min_doc_ids[components[fingerprint]],
        }
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert any(len(component) > 1 for component in components.values())
    assert_same_rows(
        collect_as_dicts(queries.near_duplicate_groups(spark, corpus_folder)), expected
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_near_pairs_match_brute_force_per_group(radius):
    fingerprints = generate_similar_fingerprints(299) + [0]
    group_ends = np.repeat([1, 64, 65, 200, 300], [1, 63, 1, 135, 100])
    batches = bit_slices.find_near_pairs(
        np.array(fingerprints, np.uint64), group_ends, radius
    )
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    pairs = combinations(range(300), 2)
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if j < group_ends[i]
        and hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize("slice_size", [8, simhash.SLICE_SIZE])
def test_splitting_skewed_buckets_preserves_components(spark, slice_size):
    fingerprints = [
        value - 2**63 for value in {*generate_similar_fingerprints(400), *range(200)}
    ]
    edges = simhash.find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), 4, slice_size
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == find_near_duplicate_components(fingerprints)


def test_edge_count_is_bounded_for_dense_component(spark):
    edges_df = simhash.find_near_duplicate_edges(
        spark.range(2048).toDF("fingerprint"), 4
    )
    assert edges_df.count() <= 15 * 2048


def test_assigns_component_to_every_edge_case_row(odd_docs):
    actual = sorted(
        (
            (row.doc_id, row.component_id)
            for row in simhash.simhash_groups(odd_docs).collect()
        ),
        key=str,
    )
    expected = zip(
        (doc_id for doc_id, _ in make_edge_case_rows()),
        [1, 1, 1, 4, 4, 6, 6, 7, 7, None, 1, -8, 9, 10, 11, 12],
    )
    assert actual == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_text(9, 3000)
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (21, long_text + " edited"),
            (20, long_text),
            (None, long_text),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [1, 4, 6, 7, 7, None, -8, 9, 10, 11, 12, 20]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input(no_docs):
    assert simhash.simhash_groups(no_docs).collect() == []
