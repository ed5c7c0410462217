"""Byte-level BPE merging within a piece. The lowest-ranked adjacent pair merges first, with ties going leftmost."""

from collections.abc import Callable, Mapping, Sequence
from heapq import heappop, heappush

import numpy as np
import pandas as pd

ID_TYPE = np.dtype("<i4")
NO_MERGE = np.iinfo(ID_TYPE).max


class Merger:
    """Applies BPE merges from a rank table in which each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], ID_TYPE)
        rank_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # Unknown pairs get index -1, which selects the trailing NO_MERGE sentinel.
        self.pairs = pd.Index(list(rank_by_pair))
        self.pair_ranks = np.array([*rank_by_pair.values(), NO_MERGE], ID_TYPE)

    def merge(self, piece: bytes) -> list[bytes]:
        """Return the BPE tokens for a single piece."""
        # Linked list indexed by token start: the token's end (zero once merged away) and the previous token's start.
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap = []

        def push_candidate(start: int, end: int) -> None:
            if (rank := self.ranks.get(piece[start:end])) is not None:
                heappush(heap, (rank, start, end))

        for start in range(len(piece) - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heappop(heap)
            if start < (middle := ends[start]) < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start:
                    push_candidate(prev_starts[start], end)
                if end < len(piece):
                    push_candidate(start, ends[end])
        return [piece[start:end] for start, end in enumerate(ends) if end]

    def merge_many(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return packed token ids for many short pieces, vectorizing merges across pieces with equal token counts."""
        lengths = np.fromiter(map(len, pieces), np.int64)
        starts = np.cumsum(lengths) - lengths
        all_ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        packed = np.empty(len(pieces), object)
        rows = np.empty(0, np.int64)
        ids = np.empty((0, lengths.max(initial=0)), ID_TYPE)
        for width in range(ids.shape[1], 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            rows = np.append(rows, new_rows)
            ids = np.vstack([ids, all_ids[starts[new_rows, None] + columns]])
            pairs = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
            ranks = np.full(ids.shape, NO_MERGE, ID_TYPE)
            ranks[:, :-1] = self.pair_ranks[
                self.pairs.get_indexer(pairs.ravel())
            ].reshape(pairs.shape)
            merge_positions = ranks.argmin(axis=1, keepdims=True)
            done = (
                np.take_along_axis(ranks, merge_positions, axis=1).ravel() == NO_MERGE
            )
            packed[rows[done]] = (
                ids[done].view(f"V{width * ID_TYPE.itemsize}").ravel().astype(object)
            )
            keep_mask = ~done[:, None] & (columns != merge_positions + 1)
            rows = rows[~done]
            ids = np.where(columns == merge_positions, ranks, ids)[keep_mask].reshape(
                len(rows), width - 1
            )
        return packed.tolist()


def join_tokens(
    merge: Callable[[bytes], list[bytes]], left: list[bytes], right: list[bytes]
) -> list[bytes]:
    """Concatenate two token sequences, re-merging a boundary window that doubles until it is stable.

    Once the window's outermost tokens are unchanged, every adjacent pair comes from a valid encoding.
    This is sufficient because the first merge across two tokens would also occur for that pair in isolation.
    """
    left_size = right_size = 2
    while True:
        window = merge(b"".join(left[-left_size:] + right[:right_size]))
        if left_size < len(left) and window[0] != left[-left_size]:
            left_size *= 2
        elif right_size < len(right) and window[-1] != right[right_size - 1]:
            right_size *= 2
        else:
            return left[:-left_size] + window + right[right_size:]
