"""Score-at-a-time search in one shard of vectors (based on Anh and Moffat, SIGIR 2006).

Each dimension is a term. Its postings are grouped into *segments* by quantised value, so all rows
in a segment get about the same score contribution from a query: the segment's *impact*. Segments
are processed by descending absolute impact, with an upper bound on the remaining contribution.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillstone.llm.arrays import sizes_to_offsets, reduce_groups, find_run_offsets

# Postings are processed in up to this many batches, with an early termination check after each.
_MAX_BOUND_CHECKS = 8
# Stop once at most this many candidates per result, or this fraction of the shard, remain.
_RESCORED_PER_RESULT = 4
_RESCORE_FRACTION = 1 / 16
# Relative tolerance, set well above the rounding error of floating-point summation.
_ROUNDING_TOLERANCE = 1e-9


class SearchResult(NamedTuple):
    """The top rows in rank order, their exact scores, and the number of postings processed."""

    rows: np.ndarray
    scores: np.ndarray
    postings: int


class ImpactIndex:
    """An inverted index over the row vectors of an integer matrix. Zeros have no postings."""

    def __init__(self, vectors: np.ndarray, levels: int) -> None:
        """Quantise each dimension into ``levels`` equal-width bins on either side of zero."""
        self._vectors = vectors
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        bin_widths = np.abs(vectors).max(0, initial=0) // levels + 1
        segment_keys = dimensions * 2 * levels + values // bin_widths[dimensions]
        order = np.argsort(segment_keys, kind="stable")
        offsets = find_run_offsets(segment_keys[order])

        self._members = np.split(rows[order], offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._dimensions = dimensions[order[offsets[:-1]]]
        self._dimension_bounds = find_run_offsets(self._dimensions)
        sorted_values = values[order].astype(np.float64)
        lows, highs = (
            reduce_groups(op, sorted_values, offsets) for op in (np.minimum, np.maximum)
        )
        self._middles = (highs + lows) / 2
        self._radii = (highs - lows) / 2

    def search(
        self, query: np.ndarray, k: int, is_candidate: np.ndarray
    ) -> SearchResult:
        """Return the top ``k`` candidates by inner product, breaking ties by lowest row index.

        After each batch of segments, the current top ``k`` rows are scored exactly. Rows whose
        upper bound is below the lowest of those scores are pruned. Once few enough candidates
        remain, or all segments are processed, the remaining candidates are rescored exactly.
        """
        k = min(k, int(is_candidate.sum()))
        weights = query[self._dimensions].astype(np.float64)
        impacts = weights * self._middles
        errors = np.abs(weights) * self._radii
        max_abs_score = self._sum_of_maxima(np.abs(impacts) + errors)
        if max_abs_score >= 2.0**63:
            raise OverflowError(
                "an inner product may exceed 64 bits; use a smaller scale"
            )
        # Per-segment upper bound on the score contribution that has not been accumulated yet.
        residual_bounds = np.maximum(impacts + errors, 0)
        partial_scores = np.where(is_candidate, 0, -np.inf)
        candidates = np.flatnonzero(is_candidate)
        postings_processed = 0
        rescore_limit = max(
            _RESCORED_PER_RESULT * k, _RESCORE_FRACTION * len(partial_scores)
        )

        for segments in self._by_descending_impact(impacts):
            if len(candidates) <= rescore_limit:
                break
            rows = np.concatenate(
                [self._members[segment] for segment in segments.tolist()]
            )
            contributions = np.repeat(impacts[segments], self._sizes[segments])
            partial_scores += np.bincount(rows, contributions, len(partial_scores))
            residual_bounds[segments] = errors[segments]
            postings_processed += len(rows)
            threshold = (
                self._vectors[np.argpartition(partial_scores, -k)[-k:]] @ query
            ).min()
            slack = (
                self._sum_of_maxima(residual_bounds)
                + _ROUNDING_TOLERANCE * max_abs_score
            )
            candidates = np.flatnonzero(partial_scores >= threshold - slack)

        scores = self._vectors[candidates] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return SearchResult(
            candidates[top_indices], scores[top_indices], postings_processed
        )

    def _by_descending_impact(self, impacts: np.ndarray) -> list[np.ndarray]:
        """Sort nonzero-impact segments by descending magnitude and batch them by posting count."""
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        offsets = sizes_to_offsets(self._sizes[order])
        splits = np.searchsorted(
            offsets, np.linspace(0, offsets[-1], _MAX_BOUND_CHECKS + 1)[1:-1]
        )
        return [segments for segments in np.split(order, splits) if len(segments)]

    def _sum_of_maxima(self, segment_values: np.ndarray) -> float:
        """Sum the maximum segment value of each dimension.

        A row is in at most one segment per dimension, so this is an upper bound on any row's total.
        """
        return reduce_groups(np.maximum, segment_values, self._dimension_bounds).sum()
