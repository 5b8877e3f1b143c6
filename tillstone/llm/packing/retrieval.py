"""Exact top-k BM25 retrieval that scores a batch of seeds against every shard of a corpus."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from tillstone.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    flatten_bytes,
    downcast_unsigned,
    iter_batch_slices,
    concat_ranges,
    find_run_offsets,
)
from tillstone.llm.packing.bm25 import ShardIndex, CorpusStatistics, Terms
from tillstone.llm.packing.seeds import SeedIndex
from tillstone.llm.tasks import share
from tillstone.session import fallback_settings
from tillstone.sources.scratch import materialize, release

Result = TypeVar("Result")

# Shard indexes, each paired with the corpus-wide ID of its first document.
_Indexes = Iterator[tuple[int, ShardIndex]]
_HIT = np.dtype([("document", "<i8"), ("score", "<f8")])
_HITS = "seed long, depth long, hits binary"
_INDEXES = "part long, index binary"
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Limit how many indexes a task reads or writes at once, and clean up shuffle files after a search.
_SEARCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.files.maxRecordsPerFile": "3",
    **FREE_SHUFFLE_FILES,
}
_HITS_PER_TRIM = 1 << 14
_WAITING_HITS = 1 << 17
# Trimming sorts all hits in a seed batch, so defer it until this ratio of stored to requested hits.
_OVERFILL = 1.5


@dataclass(frozen=True)
class CorpusIndex:
    """The materialized shard indexes of a corpus. Document IDs run consecutively across parts."""

    rows: DataFrame
    firsts: dict[int, int]
    lengths: np.ndarray
    statistics: CorpusStatistics
    own_table: DataFrame | None = None

    @classmethod
    def of(cls, parts: DataFrame, statistics: CorpusStatistics) -> CorpusIndex:
        """Build from rows of ``part``, pickled ``index`` and document ``lengths`` in tokens."""
        lengths_table = (
            parts.select("part", "lengths").dropna().toArrow().sort_by("part")
        )
        lengths, byte_offsets = flatten_bytes(lengths_table["lengths"].combine_chunks())
        base_ids = dict(
            zip(lengths_table["part"].to_pylist(), (byte_offsets // 4).tolist())
        )
        index_df = _partition_per_core(parts.select("part", "index").dropna())
        return cls(index_df, base_ids, lengths.view("<u4"), statistics)

    def locate(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each corpus-wide document ID to its part and its slot within that part."""
        parts, base_ids = np.array(list(self.firsts.items())).T
        part_indices = np.searchsorted(base_ids, documents, "right") - 1
        return parts[part_indices], documents - base_ids[part_indices]

    def reduced_to(self, keep_mask: np.ndarray) -> CorpusIndex:
        """Return a new index filtered to the documents in ``keep_mask``, and close this one.

        Document IDs and scores are unchanged.
        """
        parts = {base_id: part for part, base_id in self.firsts.items()}
        filtered_df = self._ask(
            _filter_indexes, (parts, np.packbits(keep_mask)), _INDEXES, materialize
        )
        self.close()
        return replace(
            self, rows=_partition_per_core(filtered_df), own_table=filtered_df
        )

    def close(self) -> None:
        """Release the table that ``reduced_to`` materialized for this index, if any."""
        if self.own_table is not None:
            release(self.own_table)

    def neighbours(
        self, depths: dict[int, int], unused: np.ndarray
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return the top ``depths[seed]`` unused documents and their scores for each seed.

        Fewer are returned only if no others share a term with the seed. Ties go to the lowest ID.
        """
        seeds, seed_depths = np.array(sorted(depths.items())).T
        queries = SeedIndex(self._terms(seeds), self.statistics)

        def collect_top_hits(hits: DataFrame) -> pa.Table:
            by_seed = hits.repartition("seed").groupBy("seed", "depth")
            hit_lists_df = by_seed.agg(collect_list("hits").alias("hits"))
            return (
                _partition_per_core(hit_lists_df)
                .mapInArrow(_merge_hits, _HITS)
                .toArrow()
            )

        # Nothing can be pruned once every seed requests all remaining documents.
        should_prune = bool(unused.sum() > seed_depths.min())
        merged = self._ask(
            _search_indexes,
            (queries, seed_depths, np.packbits(unused), should_prune),
            _HITS,
            collect_top_hits,
        )
        hit_arrays = (np.frombuffer(hits.as_buffer(), _HIT) for hits in merged["hits"])
        return {
            seed: (hits["document"], hits["score"])
            for seed, hits in zip(seeds[merged["seed"].to_numpy()].tolist(), hit_arrays)
        }

    def _terms(self, seeds: np.ndarray) -> Terms:
        terms_table = self._ask(
            _read_terms, (seeds,), "seed long, terms binary"
        ).sort_by("seed")
        hashes, byte_offsets = flatten_bytes(terms_table["terms"].combine_chunks())
        return Terms(hashes.view(np.uint64), byte_offsets // 8)

    def _ask(
        self,
        task: Callable[..., Iterator[pa.RecordBatch]],
        args: tuple,
        schema: str,
        action: Callable[[DataFrame], Result] = lambda rows: rows.toArrow(),
    ) -> Result:
        spark = self.rows.sparkSession
        broadcast = share(spark, (self.firsts, args))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            base_ids, task_args = broadcast.value
            indexes = (
                (base_ids[part.as_py()], pickle.loads(index.as_buffer()))
                for batch in batches
                for part, index in zip(batch["part"], batch["index"])
            )
            pa.default_memory_pool().release_unused()
            yield from task(indexes, *task_args)
            pa.default_memory_pool().release_unused()

        # Filtered indexes vary in size, so balance the files across cores by byte size.
        partition_settings = {
            "spark.sql.files.maxPartitionNum": str(
                spark.sparkContext.defaultParallelism
            )
        }
        with fallback_settings(spark, _SEARCH_SETTINGS | partition_settings):
            result = action(self.rows.mapInArrow(process_partition, schema))
        broadcast.destroy()
        return result


def _partition_per_core(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, since each extra task emits more hits for every seed."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def _read_terms(indexes: _Indexes, seeds: np.ndarray) -> Iterator[pa.RecordBatch]:
    for base_id, index in indexes:
        shard_seeds = seeds[(base_id <= seeds) & (seeds < base_id + len(index))]
        if len(shard_seeds):
            terms = to_binary_array(*index.terms_of(shard_seeds - base_id)).cast(
                pa.binary()
            )
            yield pa.record_batch({"seed": shard_seeds, "terms": terms})


def _filter_indexes(
    indexes: _Indexes, parts: dict[int, int], kept_bits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    corpus_mask = np.unpackbits(kept_bits).view(bool)
    for base_id, index in indexes:
        shard_mask = corpus_mask[base_id : base_id + len(index)]
        if shard_mask.any():
            pickled_index = pickle.dumps(index.reduced_to(shard_mask))
            yield pa.record_batch({"part": [parts[base_id]], "index": [pickled_index]})


def _search_indexes(
    indexes: _Indexes,
    queries: SeedIndex,
    depths: np.ndarray,
    unused_bits: np.ndarray,
    prunes: bool = False,
) -> Iterator[pa.RecordBatch]:
    corpus_unused = np.unpackbits(unused_bits).view(bool)
    depths = depths[queries.order]
    top_hits = _TopHitsAccumulator(depths)
    score_shard = (
        partial(queries.scores, floors=top_hits.floors) if prunes else queries.scores
    )
    for base_id, index in indexes:
        shard_unused = corpus_unused[base_id : base_id + len(index)]
        if shard_unused.any():
            for slot, scores in score_shard(index, shard_unused):
                top_hits.offer(base_id + slot, scores)
    for seed_slice, hits in top_hits.lists():
        yield pa.record_batch(
            {
                "seed": queries.order[seed_slice],
                "depth": depths[seed_slice],
                "hits": hits,
            }
        )


def _merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the per-task hit lists into one ranked top-k list per seed."""
    for batch in batches:
        merged = []
        for depth, hit_lists in zip(batch["depth"].to_pylist(), batch["hits"]):
            hits = _select_top_hits(
                np.frombuffer(b"".join(hit_lists.as_py()), _HIT), depth
            )
            merged.append(
                hits.take(np.lexsort((hits["document"], -hits["score"]))).tobytes()
            )
        yield batch.set_column(2, "hits", pa.array(merged, pa.binary()))


def _select_top_hits(hits: np.ndarray, depth: int) -> np.ndarray:
    """Return the top ``depth`` hits, unsorted, breaking ties by lowest document ID."""
    if len(hits) <= depth:
        return hits
    scores = hits["score"]
    threshold = np.partition(scores, -depth)[-depth]
    (above,), (tied,) = (scores > threshold).nonzero(), (scores == threshold).nonzero()
    if len(tied) > 1:
        tied = tied[hits["document"][tied].argsort()[: depth - len(above)]]
    return hits.take(np.concatenate([above, tied]))


def _best_of_each(
    hits: np.ndarray, groups: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each group's ``_select_top_hits``, and of its k-th hit, if any."""
    # Rounding to float32 preserves order, so only ties with the k-th hit need an exact comparison.
    keys = groups << 32 | ~hits["score"].astype(np.float32).view(np.uint32)
    sorted_keys = np.sort(keys)
    offsets = np.searchsorted(sorted_keys, np.arange(len(depths) + 1) << 32)
    full_groups = np.flatnonzero(np.diff(offsets) >= depths)
    ends = offsets[full_groups] + depths[full_groups]
    kth_keys = np.full(len(depths), len(depths) << 32)
    kth_keys[full_groups] = sorted_keys[ends - 1]
    cutoffs = kth_keys.take(groups)
    keep_mask = keys < cutoffs
    tied = np.flatnonzero(keys == cutoffs)
    tied = tied[
        np.lexsort((hits["document"][tied], -hits["score"][tied], groups[tied]))
    ]
    starts = find_run_offsets(groups[tied])[:-1]
    num_needed = ends - np.searchsorted(sorted_keys, kth_keys[full_groups])
    keep_mask[tied[concat_ranges(starts, num_needed)]] = True
    return np.flatnonzero(keep_mask), tied[starts + num_needed - 1]


class _TopHitsAccumulator:
    """Tracks the running top-k hits of each seed. New hits are buffered and merged in bulk.

    ``floors`` holds each seed's top-k score threshold. It is updated in place and never decreases.
    """

    def __init__(self, depths: np.ndarray) -> None:
        self._depths = depths
        self._portions = list(iter_batch_slices(depths, _HITS_PER_TRIM))
        # Each batch of seeds stores a list of (seed IDs, hits) array pairs.
        empty_chunk = np.zeros(0, np.uint8), np.zeros(0, _HIT)
        self._held = {seed_slice.start: [empty_chunk] for seed_slice in self._portions}
        self._waiting, self._waiting_hits = [], 0
        self.floors = np.full(len(depths), np.finfo(np.float64).tiny)
        self._floor_documents = np.zeros(len(depths), np.int64)
        self._room = min(int(depths.sum()), _WAITING_HITS)

    def offer(self, doc_id: int, scores: np.ndarray) -> None:
        """Buffer a document as a candidate for every seed whose score threshold it meets."""
        (seeds,) = (scores >= self.floors).nonzero()
        if len(seeds):
            self._waiting.append((doc_id, seeds, scores.take(seeds)))
            self._waiting_hits += len(seeds)
            if self._waiting_hits >= self._room:
                self._sort_in()

    def trim(self, seeds: slice) -> None:
        """Keep only the top-k hits for a batch of seeds, and update their thresholds."""
        seed_ids, hits = map(np.concatenate, zip(*self._held[seeds.start]))
        groups = seed_ids.astype(np.int64) - seeds.start
        top_indices, kth_indices = _best_of_each(hits, groups, self._depths[seeds])
        self._held[seeds.start] = [(seed_ids.take(top_indices), hits.take(top_indices))]
        self.floors[seed_ids[kth_indices]] = hits["score"][kth_indices]
        self._floor_documents[seed_ids[kth_indices]] = hits["document"][kth_indices]

    def lists(self) -> Iterator[tuple[slice, pa.Array]]:
        """Yield each batch of seeds with one binary value of unsorted top-k hits per seed."""
        if self._waiting:
            self._sort_in()
        for seed_slice in self._portions:
            self.trim(seed_slice)
            ((seeds, hits),) = self._held[seed_slice.start]
            hits = hits.take(np.argsort(seeds, kind="stable")).view(np.uint8)
            offsets = sizes_to_offsets(
                np.bincount(seeds, minlength=seed_slice.stop)[seed_slice]
            )
            yield seed_slice, to_binary_array(hits, offsets * _HIT.itemsize).cast(
                pa.binary()
            )

    def _sort_in(self) -> None:
        doc_ids, seed_lists, scores = zip(*self._waiting)
        self._waiting, self._waiting_hits = [], 0
        seeds = np.concatenate(seed_lists)
        hits = np.empty(len(seeds), _HIT)
        hits["document"] = np.repeat(doc_ids, list(map(len, seed_lists)))
        hits["score"] = np.concatenate(scores)
        above_threshold = hits["score"] > self.floors.take(seeds)
        order = np.flatnonzero(
            above_threshold | (hits["document"] < self._floor_documents.take(seeds))
        )
        seeds = downcast_unsigned(seeds)
        order = order.take(np.argsort(seeds.take(order), kind="stable"))
        offsets = sizes_to_offsets(
            np.bincount(seeds.take(order), minlength=len(self._depths))
        )
        for seed_slice in self._portions:
            if len(
                indices := order[offsets[seed_slice.start] : offsets[seed_slice.stop]]
            ):
                self._held[seed_slice.start].append(
                    (seeds.take(indices), hits.take(indices))
                )
                num_hits = sum(
                    len(seed_ids) for seed_ids, _ in self._held[seed_slice.start]
                )
                if num_hits >= _OVERFILL * self._depths[seed_slice].sum():
                    self.trim(seed_slice)
