"""Assign documents to sequence positions using BM25 neighbours from the whole corpus.

A *chain* is a series of sequences, each seeded by the document that overflowed the previous one.
Chains are extended round-robin, and their seeds are searched in batches. A seed's hits are its
exact top-k, so the first hit that no chain has used is its best unused neighbour. A chain that
exhausts its hits waits for a search with a larger k (its *depth*) rather than take a worse match.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstone.llm.arrays import sizes_to_offsets, iter_batch_slices
from tillstone.llm.packing.bm25 import ShardIndex, CorpusStatistics
from tillstone.llm.packing.retrieval import CorpusIndex
from tillstone.operators.combining import union_by_name
from tillstone.sources.scratch import materialize

# More chains need fewer passes over the index, but each may end in a short sequence.
_SEQUENCES_PER_CHAIN = 32
_MAX_CHAINS = 4096
_FIRST_DEPTH = 64
# Limits on the number of upcoming seed candidates whose hits are prefetched.
_MIN_AHEAD, _MAX_AHEAD = 32, 8192
# Token budget per batch of seeds. Each requested hit counts as _HIT_TOKENS tokens.
_BLOCK_TOKENS = 16 << 20
_HIT_TOKENS = 12
# Compacting the index is worthwhile once it drops a third of the tokens, and at least this many.
_MIN_DROPPED_TOKENS = 4 << 20
_COLUMNS = ["part", "slot", "chain", "position", "score"]
_PLACE = "part long, slot long, chain long, position long, score double"

_Placement = tuple[int, int, int, float]


def place_documents(
    parts: DataFrame, statistics: CorpusStatistics, window: int
) -> DataFrame:
    """Return the ``chain``, token ``position`` and ``score`` for each (``part``, ``slot``)."""
    index = CorpusIndex.of(parts, statistics)
    if len(index.firsts) <= 1:
        index_df = parts.select("part", "lengths", "index").dropna()
        place_fn = partial(_place_in_one_chain, statistics, window)
        return materialize(index_df.mapInArrow(place_fn, _PLACE))
    placements = _PackingState(index, window).run()
    batch_dfs = []
    while len(batch := np.fromiter(islice(placements, 1 << 18), "i8, i8, i8, f8")):
        doc_ids, *placement_columns = (batch[name].copy() for name in batch.dtype.names)
        table = pa.table([*index.locate(doc_ids), *placement_columns], _COLUMNS)
        batch_dfs.append(materialize(parts.sparkSession.createDataFrame(table)))
    return union_by_name(batch_dfs)


@dataclass
class _Chain:
    number: int
    depth: int
    tokens: int = 0
    seed: int | None = None
    has_ended: bool = False


class _PackingState:
    """Driver-side state for building chains and tracking which documents are still unused."""

    def __init__(self, index: CorpusIndex, window: int) -> None:
        self._index, self._window = index, window
        self._unused = np.ones(len(index.lengths), bool)
        self._tokens_left = self._tokens_indexed = int(index.lengths.sum())
        # Remaining token capacity across the open sequences of all active chains.
        self._room = 0
        self._next_in_line = self._drawn = 0

    def run(self) -> Iterator[_Placement]:
        """Yield each document once with its chain, position and score, in selection order."""
        num_chains = min(
            -(-self._tokens_left // (_SEQUENCES_PER_CHAIN * self._window)), _MAX_CHAINS
        )
        chains = [_Chain(chain_id, _FIRST_DEPTH) for chain_id in range(num_chains)]
        for chain in chains:
            yield from self._extend(chain, {}, {})
        self._drawn = 0
        while self._tokens_left:
            chains = [chain for chain in chains if not chain.has_ended]
            seeds = [chain.seed for chain in chains]
            self._drop_placed(seeds)
            depths = np.array([chain.depth for chain in chains])
            costs = self._index.lengths[seeds] + _HIT_TOKENS * depths
            for batch_slice in iter_batch_slices(costs, _BLOCK_TOKENS):
                if self._tokens_left:
                    yield from self._take_turns(chains[batch_slice])
        self._index.close()

    def _drop_placed(self, seeds: list[int]) -> None:
        """Compact the index to unused documents and current seeds, if that drops enough tokens."""
        stale_tokens = (
            self._tokens_indexed
            - self._tokens_left
            - int(self._index.lengths[seeds].sum())
        )
        if stale_tokens >= max(self._tokens_indexed / 3, _MIN_DROPPED_TOKENS):
            keep_mask = self._unused.copy()
            keep_mask[seeds] = True
            self._index = self._index.reduced_to(keep_mask)
            self._tokens_indexed -= stale_tokens

    def _take_turns(self, chains: list[_Chain]) -> Iterator[_Placement]:
        num_prefetch = min(max(4 * self._drawn, _MIN_AHEAD), _MAX_AHEAD)
        prefetch_ids = (
            self._next_in_line
            + np.flatnonzero(self._unused[self._next_in_line :])[:num_prefetch]
        )
        prefetch_ids = prefetch_ids[
            np.cumsum(self._index.lengths[prefetch_ids]) <= _BLOCK_TOKENS // 8
        ]
        depths = dict.fromkeys(prefetch_ids.tolist(), _FIRST_DEPTH)
        depths |= {chain.seed: chain.depth for chain in chains}
        hits = self._index.neighbours(depths, self._unused)
        self._drawn = 0
        for chain in chains:
            yield from self._extend(chain, hits, depths)

    def _extend(
        self, chain: _Chain, hits: dict, depths: dict[int, int]
    ) -> Iterator[_Placement]:
        """Extend a chain until it ends or choosing the next document requires another search."""
        while self._tokens_left and not chain.has_ended:
            seed = chain.seed
            if seed is None:
                self._next_in_line += int(self._unused[self._next_in_line :].argmax())
                self._drawn += 1
                yield from self._append(chain, self._next_in_line, 0.0)
                continue
            if seed not in hits:
                return
            doc_ids, scores = hits[seed]
            for rank in map(int, np.flatnonzero(self._unused[doc_ids])):
                yield from self._append(chain, int(doc_ids[rank]), float(scores[rank]))
                if chain.seed != seed:
                    chain.depth = max(_FIRST_DEPTH, 3 * rank, 3 * chain.depth // 4)
                    break
            else:
                if len(doc_ids) == depths[seed]:
                    chain.depth = max(chain.depth, 4 * depths[seed])
                    return
                chain.seed = None

    def _append(self, chain: _Chain, doc_id: int, score: float) -> Iterator[_Placement]:
        length = int(self._index.lengths[doc_id])
        capacity = -chain.tokens % self._window
        self._room -= capacity
        if length > capacity and self._tokens_left <= self._room + capacity:
            # The remaining tokens fit in the open sequences, so a new one would only add padding.
            chain.seed, chain.has_ended = None, True
            return
        yield doc_id, chain.number, chain.tokens, score
        self._unused[doc_id] = False
        self._tokens_left -= length
        chain.tokens += length
        self._room += -chain.tokens % self._window
        if chain.seed is None or length >= capacity:
            chain.seed = doc_id if chain.tokens % self._window else None


def _place_in_one_chain(
    statistics: CorpusStatistics, window: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Place all documents in a single task, for a corpus that fits in one shard index."""
    for row in (row for batch in parts for row in batch.to_pylist()):
        lengths = np.frombuffer(row["lengths"], "<u4")
        selected = _select_documents(
            pickle.loads(row["index"]), statistics, lengths.tolist(), window
        )
        order, scores = map(np.array, zip(*selected))
        part_ids = np.full(len(order), row["part"])
        positions = sizes_to_offsets(lengths[order])[:-1]
        yield pa.record_batch(
            [part_ids, order, np.zeros_like(order), positions, scores], _COLUMNS
        )


def _select_documents(
    index: ShardIndex, statistics: CorpusStatistics, lengths: list[int], window: int
) -> Iterator[tuple[int, float]]:
    """Yield each document once with its score, in packing order."""
    search = index.searcher(statistics)
    unused = np.ones(len(lengths), bool)
    offset = 0
    for initial_seed in range(len(lengths)):
        candidates = iter([(initial_seed, 0.0)] if unused[initial_seed] else [])
        while candidate := next(candidates, None):
            yield candidate
            doc_id, _ = candidate
            unused[doc_id] = False
            completed_sequences, offset = divmod(offset + lengths[doc_id], window)
            if not offset:
                break
            if completed_sequences or doc_id == initial_seed:
                candidates = search(doc_id, unused)
