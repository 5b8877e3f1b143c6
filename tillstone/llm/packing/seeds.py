"""Inverted index over a batch of seeds, used to score a document against all of them at once.

Seeds and documents are clustered by their common terms, which mostly separates languages, and
documents are also batched by length. Terms that a document batch often shares with a seed cluster
are scored by dense matrix multiplication, and all others through posting lists of seeds.

Every shared term counts on either path, so clustering affects speed but never scores. Posting lists
are scored first, so the dense path can prune pairs that provably cannot reach a seed's top-k.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from tillstone.llm.arrays import (
    sizes_to_offsets,
    hash_to_bucket,
    downcast_unsigned,
    offsets_to_group_ids,
    lookup_sorted,
    iter_batch_slices,
    concat_ranges,
    find_run_offsets,
)
from tillstone.llm.packing.bm25 import TERM_BUCKETS, ShardIndex, CorpusStatistics, Terms

_NUM_GROUPS = 6
_GROUPING_TERMS = 512
_COMMON_TERMS = 8192
# A cluster's matrix includes the common terms that occur in more than this fraction of its seeds.
_MIN_TERM_DENSITY = 0.04
# Dense scoring is cheaper for a term shared by more than this fraction of document-seed pairs.
_DENSE_SHARE = 0.009
# Fixed overhead of a matrix multiplication, modelled as this many extra documents and seeds.
_SETUP_COST = 32
# Weights are quantized to multiples of this so that sums are exact and independent of order.
_WEIGHT_STEP = 2.0**-36
# Batch size budget, measured in scores. Each document and posting adds a fixed overhead.
_SCORES_AT_ONCE = 1 << 21
_DOCUMENT_SCORES, _POSTING_SCORES = 1024, 4
_SEEDS_AT_ONCE = 512
_POSTINGS_PER_BATCH = 1 << 18
# Posting lists are stored in blocks of this many seeds, as fixed-width rows are fastest to gather.
_POSTING_BLOCK_SIZE = 8
# Prune a multiplication in steps of this many seeds, unless over this fraction is needed anyway.
_SEEDS_PER_STEP, _NEEDED_SHARE = 128, 0.8
# Below this many dense terms, one upper bound per batch is cheaper than one per document.
_FEW_TERMS = 32


class _SeedTermMatrix(NamedTuple):
    """A seed cluster, the ``ranks`` of its common terms, and a packed term-by-seed bit matrix."""

    seeds: slice
    ranks: np.ndarray
    held: np.ndarray


class SeedIndex:
    """Inverted index over a batch of seeds. Scores follow ``order``, which sorts seeds by cluster.

    Every term has a posting list of the seeds that contain it. A common term also has a frequency
    *rank*, and a *residual* posting list of the seeds that no matrix covers.
    """

    def __init__(self, seeds: Terms, statistics: CorpusStatistics) -> None:
        self._vocabulary, offsets, seed_ids = seeds.lists()
        num_seeds = len(seeds.bounds) - 1
        sizes = np.diff(offsets)
        idf = statistics.rarity[hash_to_bucket(self._vocabulary, TERM_BUCKETS)]
        common_terms = np.argsort(downcast_unsigned(num_seeds - sizes), kind="stable")[
            :_COMMON_TERMS
        ]
        # Add a sentinel entry for out-of-vocabulary terms and a sentinel rank for uncommon terms.
        self._rarity = np.append(idf, np.float32(0))
        self._ranks = np.full(len(sizes) + 1, len(common_terms), np.int16)
        self._ranks[common_terms] = np.arange(len(common_terms))

        def build_incidence_matrix(term_ids: np.ndarray) -> np.ndarray:
            matrix = np.zeros((len(term_ids), num_seeds), bool)
            row_offsets = np.repeat(
                np.arange(len(term_ids)) * num_seeds, sizes[term_ids]
            )
            matrix.put(
                row_offsets
                + seed_ids.take(concat_ranges(offsets[term_ids], sizes[term_ids])),
                True,
            )
            return matrix

        clusters = _assign_clusters(
            build_incidence_matrix(common_terms[:_GROUPING_TERMS]).T.astype(np.float32)
        )
        self.order = np.argsort(clusters, kind="stable")
        seed_ids = np.argsort(self.order).astype(seed_ids.dtype)[seed_ids]
        cluster_offsets = find_run_offsets(clusters[self.order])
        cluster_slices = [slice(*bounds) for bounds in pairwise(cluster_offsets)]
        cluster_sizes = np.diff(cluster_offsets)[:, None]
        chunks = np.array_split(common_terms, _COMMON_TERMS // _GROUPING_TERMS)
        splits = (
            _split_postings(build_incidence_matrix(term_ids), cluster_slices)
            for term_ids in chunks
        )
        residual_seeds, residual_sizes, *bitmaps = map(np.concatenate, zip(*splits))

        counts = np.array([np.bitwise_count(bitmap).sum(1) for bitmap in bitmaps])
        self._products = [
            _SeedTermMatrix(seed_slice, ranks, bitmap[ranks])
            for seed_slice, ranks, bitmap in zip(
                cluster_slices, map(np.flatnonzero, counts), bitmaps
            )
        ]
        self._shares = counts.sum(0) / (
            (cluster_sizes * (counts > 0)).sum(0) + _SETUP_COST
        )
        # Label each term with the cluster where it occurs most, or a sentinel if no matrix has it.
        self._homes = downcast_unsigned(
            np.append(counts.argmax(0), len(cluster_slices))
        )
        self._homes[:-1][self._shares == 0] = len(cluster_slices)
        postings = np.concatenate([seed_ids, residual_seeds.astype(seed_ids.dtype)])
        self._strips, spans = _to_padded_blocks(
            postings, np.concatenate([sizes, [0], residual_sizes]), num_seeds
        )
        self._spans, self._left_spans = np.split(spans, [len(sizes) + 1])

    def scores(
        self, shard: ShardIndex, unused: np.ndarray, floors: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each ``unused`` document that has at least one term, with its scores for all seeds.

        Scores below the seed's threshold in ``floors`` may be underestimated; the rest are exact.
        The caller may raise the thresholds in place between documents.
        """
        floors = np.zeros(len(self.order)) if floors is None else floors
        vocab_indices = lookup_sorted(self._vocabulary, shard.vocabulary())
        idf = self._rarity.take(vocab_indices)
        ranks = self._ranks.take(vocab_indices).astype(np.int64)
        spans = np.concatenate(
            [self._spans.take(vocab_indices, axis=0), self._left_spans]
        )

        def score_batch(batch: np.ndarray) -> np.ndarray:
            term_ids, weights = shard.postings(batch, idf)
            weights = np.ceil(weights / _WEIGHT_STEP) * _WEIGHT_STEP
            posting_ranks = ranks.take(term_ids)
            offsets = sizes_to_offsets(shard.sizes[batch])
            is_dense, dense_weights, dense_postings = self._densify(
                posting_ranks, weights, offsets
            )
            # Terms on the dense path still need their residual posting lists scored.
            term_ids[dense_postings] = len(vocab_indices) + posting_ranks.take(
                dense_postings
            )
            totals = self._sum_lists(spans.take(term_ids, axis=0), weights, offsets)
            row_by_rank = sizes_to_offsets(is_dense)
            for seed_slice, cluster_ranks, bitmap in self._products:
                term_mask = is_dense.take(cluster_ranks)
                if term_mask.any():
                    cluster_weights = dense_weights.take(
                        row_by_rank.take(cluster_ranks[term_mask]), axis=0
                    ).T
                    _add_matrix_scores(
                        totals[:, seed_slice],
                        cluster_weights,
                        bitmap[term_mask],
                        floors[seed_slice],
                    )
            return totals

        longest_first = np.argsort(-shard.sizes, kind="stable")
        candidates = longest_first[(unused & (shard.sizes > 0))[longest_first]]
        votes = shard.tally(
            candidates, self._homes.take(ranks), len(self._products) + 1
        )
        doc_clusters = votes[:, :-1].argmax(1)
        batches = []
        for cluster in range(len(self._products)):
            doc_ids = candidates[doc_clusters == cluster]
            costs = (
                len(self.order)
                + _DOCUMENT_SCORES
                + _POSTING_SCORES * shard.sizes[doc_ids]
            )
            batches += enumerate(
                doc_ids[doc_slice]
                for doc_slice in iter_batch_slices(costs, _SCORES_AT_ONCE)
            )
        # Long documents score highest, so start with each cluster's to raise the thresholds early.
        for _, batch in sorted(batches, key=itemgetter(0)):
            yield from zip(batch.tolist(), score_batch(batch))

    def _densify(
        self, ranks: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of ranks worth scoring densely, their weight matrix and posting indices."""
        num_docs = len(offsets) - 1
        doc_freqs = np.bincount(ranks, minlength=len(self._shares) + 1)[:-1]
        is_dense = doc_freqs * self._shares > _DENSE_SHARE * (num_docs + _SETUP_COST)
        row_by_rank = sizes_to_offsets(is_dense)
        postings = np.flatnonzero(np.append(is_dense, False).take(ranks))
        dense_weights = np.zeros((row_by_rank[-1], num_docs))
        doc_ids = offsets_to_group_ids(np.searchsorted(postings, offsets))
        dense_weights.put(
            row_by_rank.take(ranks.take(postings)) * num_docs + doc_ids,
            weights.take(postings),
        )
        return is_dense, dense_weights, postings

    def _sum_lists(
        self, spans: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Sum ``weights`` per document and seed over the posting lists that ``spans`` refer to."""
        totals = np.zeros((len(offsets) - 1, len(self.order) + _POSTING_BLOCK_SIZE))
        starts, block_counts = spans.T.astype(np.int64, order="C")
        sizes = block_counts * _POSTING_BLOCK_SIZE
        for doc_slice in iter_batch_slices(
            np.add.reduceat(sizes, offsets[:-1]), _POSTINGS_PER_BATCH
        ):
            posting_slice = slice(offsets[doc_slice.start], offsets[doc_slice.stop])
            seed_ids = self._strips.take(
                concat_ranges(starts[posting_slice], block_counts[posting_slice]),
                axis=0,
            ).ravel()
            for row, (start, end) in zip(
                totals[doc_slice], pairwise(offsets[doc_slice.start :].tolist())
            ):
                increments = weights[start:end].repeat(sizes[start:end])
                np.add.at(row, seed_ids[: len(increments)].astype(np.intp), increments)
                seed_ids = seed_ids[len(increments) :]
        return totals[:, : len(self.order)]


def _add_matrix_scores(
    totals: np.ndarray, weights: np.ndarray, bitmap: np.ndarray, floors: np.ndarray
) -> None:
    """Add dense term scores to ``totals``. Pairs that cannot reach ``floors`` may be skipped."""
    cutoffs = _find_document_cutoffs(totals, weights, floors)
    incidence = np.unpackbits(bitmap, axis=1, count=len(floors))
    if cutoffs.mean() > _NEEDED_SHARE * len(totals):
        for start in range(0, len(floors), _SEEDS_AT_ONCE):
            seed_slice = slice(start, start + _SEEDS_AT_ONCE)
            totals[:, seed_slice] += np.matmul(
                weights, incidence[:, seed_slice].astype(np.float64)
            )
        return
    seeds_by_cutoff = np.argsort(cutoffs, kind="stable")[::-1][
        : np.count_nonzero(cutoffs)
    ]
    for start in range(0, len(seeds_by_cutoff), _SEEDS_PER_STEP):
        seed_ids = np.sort(seeds_by_cutoff[start : start + _SEEDS_PER_STEP])
        end = cutoffs[seed_ids].max()
        totals[:end, seed_ids] += np.matmul(
            weights[:end], incidence.take(seed_ids, axis=1).astype(np.float64)
        )


def _find_document_cutoffs(
    totals: np.ndarray, weights: np.ndarray, floors: np.ndarray
) -> np.ndarray:
    """Return, per seed, the row from which all score upper bounds fall below its threshold."""
    max_gains = weights.sum(1, keepdims=True)
    if weights.shape[1] < _FEW_TERMS:
        return len(totals) * (totals.max(0) + max_gains.max() >= floors)
    row_ends = downcast_unsigned(np.arange(1, len(totals) + 1))
    return (row_ends[:, None] * (totals + max_gains >= floors)).max(0)


def _to_padded_blocks(
    seed_ids: np.ndarray, sizes: np.ndarray, num_seeds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return posting lists as fixed-width blocks, plus each list's first block and block count.

    The last block of a list is padded with dummy seed IDs of ``num_seeds`` and above.
    """
    block_counts = -(-sizes // _POSTING_BLOCK_SIZE)
    offsets = sizes_to_offsets(block_counts)
    blocks = np.tile(
        downcast_unsigned(num_seeds + np.arange(_POSTING_BLOCK_SIZE)), offsets[-1]
    )
    run_lengths = np.column_stack([sizes, -sizes % _POSTING_BLOCK_SIZE]).ravel()
    blocks[np.tile([True, False], len(sizes)).repeat(run_lengths)] = seed_ids
    return blocks.reshape(-1, _POSTING_BLOCK_SIZE), downcast_unsigned(
        np.column_stack([offsets[:-1], block_counts])
    )


def _assign_clusters(points: np.ndarray) -> np.ndarray:
    """Cluster rows by spherical k-means, initialized with the rows that add the most new terms."""
    centroids = np.zeros((_NUM_GROUPS, points.shape[1]), np.float32)
    for centroid in centroids:
        centroid[:] = points[(points @ (1 - centroids.max(0))).argmax()]
    for _ in range(4):
        directions = centroids / np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), 1
        )
        labels = (points @ directions.T).argmax(1)
        centroids = np.eye(_NUM_GROUPS, dtype=np.float32)[labels].T @ points
    return labels


def _split_postings(
    incidence: np.ndarray, cluster_slices: list[slice]
) -> tuple[np.ndarray, ...]:
    """Return the residual postings, their count per term, and a bit matrix for each cluster."""
    bitmaps = []
    for seed_slice in cluster_slices:
        bitmap = np.packbits(incidence[:, seed_slice], axis=1)
        is_dense = np.bitwise_count(bitmap).sum(1) > _MIN_TERM_DENSITY * (
            seed_slice.stop - seed_slice.start
        )
        incidence[is_dense, seed_slice], bitmap[~is_dense] = False, 0
        bitmaps.append(bitmap)
    term_ids, residual_seeds = np.divmod(np.flatnonzero(incidence), incidence.shape[1])
    return residual_seeds, np.bincount(term_ids, minlength=len(incidence)), *bitmaps
