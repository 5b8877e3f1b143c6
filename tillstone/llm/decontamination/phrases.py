"""Phrase and proximity search over the posting lists of one index segment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstone.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    iter_batch_slices,
    concat_ranges,
)
from tillstone.llm.words import split_words

# Postings are encoded as term_id * _TERM_STRIDE + position, so all lists fit in one sorted array.
_TERM_STRIDE = 1 << 33
_MAX_POSITION = (1 << 31) - 1
_CANDIDATES_PER_BATCH = 1 << 20
_WINDOW_TERMS_PER_BATCH = 1 << 20


class Matches(NamedTuple):
    """Window matches as parallel arrays of item index, start position and exclusive end."""

    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class BenchmarkItems(NamedTuple):
    """Tokenized items: ``words`` holds indices into ``terms``, and ``bounds`` the item offsets."""

    item_ids: pa.Array
    words: np.ndarray
    terms: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array) -> BenchmarkItems:
        """Split the texts into words."""
        tokenized = split_words(texts)
        return cls(item_ids, *tokenized.distinct(), tokenized.bounds)


@dataclass(frozen=True)
class Phrases:
    """Sliding windows over items. Window ``i`` has ``sizes[i]`` words starting at ``firsts[i]``."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    items: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, block: BenchmarkItems, window: int) -> Phrases:
        """Build all n-grams of ``window`` words; a shorter, non-empty item becomes one window."""
        item_ids, term_ids, terms, item_offsets = block
        item_lengths = np.diff(item_offsets)
        window_counts = np.maximum(item_lengths - window + 1, item_lengths > 0)
        item_indices = offsets_to_group_ids(sizes_to_offsets(window_counts))
        starts = concat_ranges(item_offsets[:-1], window_counts)
        sizes = np.minimum(item_lengths, window)[item_indices]
        return cls(
            item_ids, terms, term_ids.astype(np.int64), item_indices, starts, sizes
        )


class PostingLists:
    """Positional posting lists keyed by integer term id."""

    def __init__(
        self, terms: np.ndarray, positions: np.ndarray, term_count: int
    ) -> None:
        """Build the posting lists from the term id and position of every occurrence."""
        sentinels = np.array([-1, term_count]) * _TERM_STRIDE
        self._postings = np.sort(
            np.append(terms * np.int64(_TERM_STRIDE) + positions, sentinels)
        )
        self._bounds = np.searchsorted(
            self._postings, np.arange(term_count + 1) * _TERM_STRIDE
        )
        self.counts = np.diff(self._bounds)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self._postings[concat_ranges(self._bounds[terms], self.counts[terms])]
            % _TERM_STRIDE
        )

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position.

        The result is greater than any valid position if there is none.
        """
        base = terms * _TERM_STRIDE
        return self._postings[np.searchsorted(self._postings, base + positions)] - base

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before a position, or a negative value if none."""
        base = terms * _TERM_STRIDE
        return (
            self._postings[np.searchsorted(self._postings, base + positions) - 1] - base
        )


def find_windows(
    phrases: Phrases, postings: PostingLists, slop: int
) -> Iterator[Matches]:
    """Yield the matches of all windows in batches of bounded size.

    A window matches where its words appear in order with at most ``slop`` extra words among them.
    Only minimal spans are returned: those that contain no other match of the same window.
    """
    width = int(phrases.sizes.max(initial=1))
    for window_slice in iter_batch_slices(
        np.full(len(phrases.sizes), width), _WINDOW_TERMS_PER_BATCH
    ):
        windows = np.arange(window_slice.start, window_slice.stop)
        # Pad short windows by repeating the last word, which does not affect the intersection.
        offsets = np.minimum(np.arange(width), phrases.sizes[windows, None] - 1)
        counts = postings.counts[phrases.words[phrases.firsts[windows, None] + offsets]]
        has_all_terms = counts.all(1)
        windows = windows[has_all_terms]
        offsets = offsets[has_all_terms]
        counts = counts[has_all_terms]
        rarest_first = np.take_along_axis(offsets, np.argsort(counts, axis=1), axis=1)
        for batch in iter_batch_slices(counts.min(1), _CANDIDATES_PER_BATCH):
            yield _intersect_postings(
                phrases, postings, windows[batch], rarest_first[batch], slop
            )


def _intersect_postings(
    phrases: Phrases,
    postings: PostingLists,
    windows: np.ndarray,
    offsets: np.ndarray,
    slop: int,
) -> Matches:
    """Shift each posting list back by its word's offset and intersect them to find match starts."""
    terms = phrases.words[phrases.firsts[windows, None] + offsets]
    rows = offsets_to_group_ids(sizes_to_offsets(postings.counts[terms[:, 0]]))
    starts = postings.positions(terms[:, 0]) - offsets[rows, 0]
    for rank in range(1, offsets.shape[1]):
        expected = starts + offsets[rows, rank]
        is_match = (
            postings.first_from(terms[rows, rank], expected - slop) <= expected + slop
        )
        rows, starts = rows[is_match], starts[is_match]
    matched_windows = windows[rows]
    if slop:
        return _find_minimal_spans(
            phrases,
            postings,
            matched_windows,
            starts + offsets[rows, 0],
            offsets[rows, 0],
            slop,
        )
    return Matches(
        phrases.items[matched_windows], starts, starts + phrases.sizes[matched_windows]
    )


def _find_minimal_spans(
    phrases: Phrases,
    postings: PostingLists,
    windows: np.ndarray,
    anchors: np.ndarray,
    anchor_offsets: np.ndarray,
    slop: int,
) -> Matches:
    """Find minimal matching spans, starting from each anchor (the window's rarest word).

    Scan forward to the window's last word, backward to its first, then forward again.
    """
    ends = _find_last_word_positions(
        phrases, postings, windows, anchors, anchor_offsets
    )
    windows = windows[ends < _MAX_POSITION]
    starts = ends[ends < _MAX_POSITION]
    for offset in reversed(range(int(phrases.sizes[windows].max(initial=1)) - 1)):
        is_active = (offset < phrases.sizes[windows] - 1) & (starts >= 0)
        terms = phrases.words[phrases.firsts[windows[is_active]] + offset]
        starts[is_active] = postings.last_before(terms, starts[is_active])
    windows = windows[starts >= 0]
    starts = starts[starts >= 0]
    ends = (
        _find_last_word_positions(
            phrases, postings, windows, starts, np.zeros_like(starts)
        )
        + 1
    )
    within_slop = ends - starts <= phrases.sizes[windows] + slop
    return Matches(
        phrases.items[windows[within_slop]], starts[within_slop], ends[within_slop]
    )


def _find_last_word_positions(
    phrases: Phrases,
    postings: PostingLists,
    windows: np.ndarray,
    positions: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return the earliest position of each window's last word.

    Each scan starts from the window's word at ``offsets``, which occurs at ``positions``.
    """
    cursors = positions.copy()
    sizes = phrases.sizes[windows]
    for offset in range(1, int(sizes.max(initial=1))):
        is_active = (offsets < offset) & (offset < sizes) & (cursors < _MAX_POSITION)
        terms = phrases.words[phrases.firsts[windows[is_active]] + offset]
        cursors[is_active] = postings.first_from(terms, cursors[is_active] + 1)
    return cursors
