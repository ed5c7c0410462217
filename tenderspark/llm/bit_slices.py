"""Compute Hamming distances between 64-bit fingerprints, 64 at a time, using bit slicing.

A block stores 64 fingerprints transposed: bit plane ``b`` is a word holding bit ``b`` of each fingerprint,
one per lane. Distances to a query use the same layout, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

BITS = LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)
COMPARISON_BATCH_SIZE = 16_384
BITS_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into ``planes[bit, block]``."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % LANES))
    return np.ascontiguousarray(
        np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block. Return the query indices and lane masks of the matches."""
    counter_width = max(1, radius.bit_length())
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    bias = 2**counter_width - 1 - radius
    counters = [
        np.full_like(lane_masks, ALL_LANES_MASK if bias >> counter_bit & 1 else 0)
        for counter_bit in range(counter_width)
    ]
    query_indices = np.arange(len(lane_masks))
    for bit in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[b, blocks] ^ ((queries >> b & 1) * ALL_LANES_MASK)
            for b in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit, producing a single carry.
        partial_sum = first_diff ^ second_diff
        counters[0], carry = counters[0] ^ partial_sum, (first_diff & second_diff) | (
            counters[0] & partial_sum
        )
        for counter_bit in range(1, counter_width):
            counters[counter_bit], carry = (
                counters[counter_bit] ^ carry,
                counters[counter_bit] & carry,
            )
        lane_masks = lane_masks & ~carry
        if (bit + 2) % BITS_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            query_indices, queries, blocks, lane_masks = (
                query_indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    return query_indices, lane_masks


def find_near_pairs(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of index pairs ``i < j < group_ends[i]`` with a Hamming distance of at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < group_ends)
    first_blocks = (rows + 1) // LANES
    block_counts = (group_ends[rows] - 1) // LANES - first_blocks + 1
    all_rows = np.repeat(rows, block_counts)
    all_blocks = np.arange(len(all_rows)) + np.repeat(
        first_blocks - np.cumsum(block_counts) + block_counts, block_counts
    )
    for offset in range(0, len(all_rows), COMPARISON_BATCH_SIZE):
        rows, blocks = (
            indices[offset : offset + COMPARISON_BATCH_SIZE]
            for indices in (all_rows, all_blocks)
        )
        lanes_before = np.maximum(rows + 1 - blocks * LANES, 0).astype(np.uint64)
        lanes_after = np.maximum((blocks + 1) * LANES - group_ends[rows], 0).astype(
            np.uint64
        )
        candidate_masks = (ALL_LANES_MASK << lanes_before) & (
            ALL_LANES_MASK >> lanes_after
        )
        query_indices, match_masks = find_lanes_within_radius(
            planes, fingerprints[rows], blocks, candidate_masks, radius
        )
        match_indices, lane_indices = np.nonzero(unpack_bits(match_masks))
        yield rows[query_indices[match_indices]], blocks[
            query_indices[match_indices]
        ] * LANES + lane_indices
