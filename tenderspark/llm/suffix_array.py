"""Deep-shallow suffix sorting, based on Manzini and Ferragina (2004).

Multikey quicksort orders suffixes by their leading bytes. Remaining ties have long common prefixes
that quicksort would scan repeatedly, so a blind trie sorts them with one comparison per suffix.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

SHALLOW_DEPTH = 16
KEY_BYTES = 8


class SuffixArray:
    """A suffix array (``order``) with the longest common prefix (LCP) lengths of adjacent suffixes (``shared``)."""

    def __init__(self, suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH):
        self.suffixes = suffixes
        self.order = list(_multikey_quicksort(suffixes, shallow_depth))
        self.ranks = {
            suffix_index: rank for rank, suffix_index in enumerate(self.order)
        }
        self.shared = [
            0,
            *(
                common_prefix_length(suffixes[a], suffixes[b])
                for a, b in pairwise(self.order)
            ),
            0,
        ]

    def longest_match(self, suffix_index: int) -> int:
        """Return the length of the longest prefix that a suffix shares with any other."""
        rank = self.ranks[suffix_index]
        return max(self.shared[rank], self.shared[rank + 1])

    def neighbours(
        self, suffix_index: int, direction: int
    ) -> Iterator[tuple[int, int]]:
        """Scan forward (1) or backward (-1) from a suffix, yielding ``(index, LCP length)`` until the LCP is empty."""
        rank = self.ranks[suffix_index]
        lcp_length = len(self.suffixes[suffix_index])
        while lcp_length := min(lcp_length, self.shared[rank + (direction > 0)]):
            rank += direction
            yield self.order[rank], lcp_length


def common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    left, right = left[:length], right[:length]
    if left == right:
        return length
    return (
        length - ((int.from_bytes(left) ^ int.from_bytes(right)).bit_length() + 7) // 8
    )


def _multikey_quicksort(suffixes: Sequence[bytes], shallow_depth: int) -> Iterator[int]:
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            yield from indices
        elif depth >= shallow_depth:
            yield from _blind_sort(suffixes, indices)
        else:
            keys = [
                suffixes[suffix_index][depth : depth + KEY_BYTES]
                for suffix_index in indices
            ]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for suffix_index, key in zip(indices, keys):
                (less if key < pivot else equal if key == pivot else greater).append(
                    suffix_index
                )
            stack += [(greater, depth), (equal, depth + KEY_BYTES), (less, depth)]


class _TrieNode(NamedTuple):
    """A node that branches on the byte at ``depth``. Each child is a node or a list of indices of equal suffixes."""

    depth: int
    branches: dict

    def byte_of(self, suffix: bytes) -> bytes:
        return suffix[self.depth : self.depth + 1]


def _blind_sort(suffixes: Sequence[bytes], indices: list[int]) -> Iterator[int]:
    root = _TrieNode(0, {suffixes[indices[0]][:1]: indices[:1]})
    for suffix_index in indices[1:]:
        _insert_suffix(root, suffixes, suffix_index)
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += [
                node.branches[byte] for byte in sorted(node.branches, reverse=True)
            ]
        else:
            yield from node


def _insert_suffix(
    root: _TrieNode, suffixes: Sequence[bytes], suffix_index: int
) -> None:
    """Insert a suffix into the trie. Following only the branching bytes finds a leaf with the longest common prefix."""
    suffix = suffixes[suffix_index]
    path = []
    leaf = root
    while isinstance(leaf, _TrieNode):
        path.append(leaf)
        leaf = leaf.branches.get(leaf.byte_of(suffix)) or next(
            iter(leaf.branches.values())
        )
    best_match = suffixes[leaf[0]]
    if suffix == best_match:
        leaf.append(suffix_index)
        return
    depth = common_prefix_length(suffix, best_match)
    node = next(node for node in reversed(path) if node.depth <= depth)
    if node.depth < depth:
        parent, byte = node, node.byte_of(suffix)
        node = parent.branches[byte] = _TrieNode(
            depth, {best_match[depth : depth + 1]: parent.branches[byte]}
        )
    node.branches[node.byte_of(suffix)] = [suffix_index]
