"""Dual-tree traversal of two fingerprint trie subtrees within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from tillstone.llm.arrays import find_run_offsets

BITS = 64
_PAIRS_PER_BATCH = 1 << 16

Pairs = tuple[np.ndarray, np.ndarray]


class _TrieLevel(NamedTuple):
    """Nodes at one depth, with each node's first key index and children by bit (-1 if absent)."""

    firsts: np.ndarray
    has_one_key: np.ndarray
    children: np.ndarray


class Subtree:
    """A binary trie over distinct fingerprints, with lazily built levels."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.keys = np.sort(fingerprints.view(np.uint64))
        self._levels: dict[int, _TrieLevel] = {}

    def level(self, depth: int) -> _TrieLevel:
        """Return the nodes with ``depth``-bit prefixes, sorted by prefix."""
        if depth not in self._levels:
            offsets = find_run_offsets(self.keys >> np.uint64(BITS - depth))
            children = np.full((2, len(offsets) - 1), -1, np.int32)
            if depth < BITS:
                prefixes = self.keys >> np.uint64(BITS - depth - 1)
                starts = find_run_offsets(prefixes)[:-1]
                parents = np.searchsorted(offsets, starts, "right") - 1
                children[prefixes[starts] & np.uint64(1), parents] = np.arange(
                    len(starts)
                )
            self._levels[depth] = _TrieLevel(
                offsets[:-1], np.diff(offsets) == 1, children
            )
        return self._levels[depth]


def find_similar_keys(
    left: Subtree, right: Subtree, depth: int, prefix_distance: int, max_distance: int
) -> Iterator[Pairs]:
    """Yield the (left, right) indices of unequal keys within Hamming distance ``max_distance``.

    The roots are at ``depth`` and their prefixes differ in ``prefix_distance`` bits. Joining a
    subtree with itself yields each pair once. Traversal is depth-first, in bounded batches.
    """
    stack = [(depth, np.array([[0], [0], [prefix_distance]], np.int32))]
    while stack:
        depth, pairs = stack.pop()
        left_level = left.level(depth)
        right_level = right.level(depth)
        # Nodes with a single key no longer branch, so compare their full keys directly.
        is_leaf_pair = (
            left_level.has_one_key[pairs[0]] & right_level.has_one_key[pairs[1]]
        )
        left_idx = left_level.firsts[pairs[0, is_leaf_pair]]
        right_idx = right_level.firsts[pairs[1, is_leaf_pair]]
        distances = np.bitwise_count(left.keys[left_idx] ^ right.keys[right_idx])
        is_match = (distances > 0) & (distances <= max_distance)
        if is_match.any():
            yield left_idx[is_match], right_idx[is_match]

        child_pairs = _descend(
            left_level, right_level, pairs.compress(~is_leaf_pair, axis=1), max_distance
        )
        if left is right:
            child_pairs = child_pairs.compress(child_pairs[0] <= child_pairs[1], axis=1)
        for start in range(0, child_pairs.shape[1], _PAIRS_PER_BATCH):
            stack.append((depth + 1, child_pairs[:, start : start + _PAIRS_PER_BATCH]))


def _descend(
    left_level: _TrieLevel,
    right_level: _TrieLevel,
    pairs: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the existing child pairs within ``max_distance``, with their prefix distances."""
    left_children = left_level.children.take(pairs[0], axis=1)
    right_children = right_level.children.take(pairs[1], axis=1)
    child_pairs = []
    for left_bit, right_bit in product((0, 1), repeat=2):
        left = left_children[left_bit]
        right = right_children[right_bit]
        distances = pairs[2] + (left_bit ^ right_bit)
        valid_idx = np.flatnonzero(
            (left >= 0) & (right >= 0) & (distances <= max_distance)
        )
        child_pairs.append(
            np.stack([left[valid_idx], right[valid_idx], distances[valid_idx]])
        )
    return np.hstack(child_pairs)


def build_spanning_forest(edges: Iterable[Pairs], num_nodes: int) -> Pairs:
    """Use union-find to build fewer than ``num_nodes`` edges with the same connected components."""
    roots = np.arange(num_nodes)
    for src, dst in edges:
        while (is_disjoint := roots[src] != roots[dst]).any():
            src = roots[src[is_disjoint]]
            dst = roots[dst[is_disjoint]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return roots[non_roots], non_roots
