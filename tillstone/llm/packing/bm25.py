"""Per-shard BM25 indexes that use corpus-wide statistics so scores are comparable across shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstone.llm.arrays import (
    sizes_to_offsets,
    hash_to_bucket,
    downcast_unsigned,
    offsets_to_group_ids,
    concat_ranges,
    find_run_offsets,
)
from tillstone.llm.words import split_words

# Terms are hashed into buckets so the statistics have a fixed size regardless of the vocabulary.
TERM_BUCKETS = 1 << 20
# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1 = 1.2
B = 0.75
_TEXT_BITS = 22
# Terms sampled per document to decide which documents to batch together. Scoring uses all terms.
_MAX_COUNTED_TERMS = 48


class Terms(NamedTuple):
    """The 42-bit word hashes of a batch of texts, with offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        """Split the texts into words and hash each word."""
        words = split_words(texts)
        return cls(words.hashes() >> np.uint64(_TEXT_BITS), words.bounds)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, text ID and term frequency of each posting, sorted by term and text."""
        keys = self.hashes << np.uint64(_TEXT_BITS) | offsets_to_group_ids(
            self.bounds
        ).view(np.uint64)
        keys.sort()
        run_offsets = find_run_offsets(keys)
        unique_keys = keys[run_offsets[:-1]]
        text_ids = hash_to_bucket(unique_keys, 1 << _TEXT_BITS)
        return unique_keys >> np.uint64(_TEXT_BITS), text_ids, np.diff(run_offsets)

    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted vocabulary, the posting list offsets and the text ID of each word."""
        keys = self.hashes << np.uint64(_TEXT_BITS)
        keys |= offsets_to_group_ids(self.bounds).view(np.uint64)
        keys.sort()
        text_ids = hash_to_bucket(keys, 1 << _TEXT_BITS).astype(
            np.min_scalar_type(len(self.bounds))
        )
        keys >>= np.uint64(_TEXT_BITS)
        offsets = find_run_offsets(keys)
        return keys[offsets[:-1]], offsets, text_ids


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency (IDF) per term bucket, and mean document length in words."""

    rarity: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, num_docs: int, num_words: int
    ) -> CorpusStatistics:
        """Compute the statistics from per-bucket posting counts and the corpus size."""
        capped_freqs = np.minimum(doc_freqs, num_docs)
        idf = np.log1p((num_docs - capped_freqs + 0.5) / (capped_freqs + 0.5))
        return cls(idf.astype(np.float32), max(num_words, 1) / max(num_docs, 1))


class ShardIndex:
    """Forward index of one shard. Document IDs are assigned in input order.

    A posting holds a term ID (its position in the shard's vocabulary) and a term frequency.
    ``sizes`` is the number of postings per document.
    """

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics) -> None:
        words = Terms.of(texts)
        terms, doc_ids, term_freqs = words.postings()
        term_offsets = find_run_offsets(terms)
        self.sizes = np.bincount(doc_ids, minlength=len(texts))
        self._term_gaps = _delta_encode(terms[term_offsets[:-1]])
        doc_order = np.argsort(downcast_unsigned(doc_ids), kind="stable")
        self._store(
            offsets_to_group_ids(term_offsets).take(doc_order),
            term_freqs.take(doc_order),
        )
        self._damping = K1 * (
            1 - B + B * np.diff(words.bounds) / statistics.mean_length
        )

    def __len__(self) -> int:
        return len(self._damping)

    def vocabulary(self) -> np.ndarray:
        """Return the shard's term hashes in ascending order."""
        return np.cumsum(self._term_gaps, dtype=np.uint64)

    def reduced_to(self, keep_mask: np.ndarray) -> ShardIndex:
        """Return a copy filtered to the documents in ``keep_mask``, preserving document IDs."""
        term_ids, term_freqs = self._read(
            np.flatnonzero(keep_mask), self.sizes[keep_mask]
        )
        term_mask = np.zeros(len(self._term_gaps), bool)
        filtered = copy(self)
        term_mask[term_ids] = True
        filtered.sizes, filtered._term_gaps = self.sizes * keep_mask, _delta_encode(
            self.vocabulary()[term_mask]
        )
        filtered._store(sizes_to_offsets(term_mask).take(term_ids), term_freqs)
        return filtered

    def terms_of(self, doc_ids: np.ndarray) -> Terms:
        """Return the distinct terms of each given document."""
        sizes = self.sizes[doc_ids]
        return Terms(
            self.vocabulary().take(self._read(doc_ids, sizes)[0]),
            sizes_to_offsets(sizes),
        )

    def tally(
        self, doc_ids: np.ndarray, labels: np.ndarray, num_labels: int
    ) -> np.ndarray:
        """Count each document's first ``_MAX_COUNTED_TERMS`` terms by label."""
        sizes = np.minimum(self.sizes[doc_ids], _MAX_COUNTED_TERMS)
        bins = np.repeat(np.arange(len(doc_ids)) * num_labels, sizes)
        bins += labels.take(self._read(doc_ids, sizes)[0])
        return np.bincount(bins, minlength=len(doc_ids) * num_labels).reshape(
            -1, num_labels
        )

    def postings(
        self, doc_ids: np.ndarray, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term ID and BM25 weight of each posting in the given documents.

        ``idf`` must be indexed by term ID, that is, in vocabulary order.
        """
        sizes = self.sizes[doc_ids]
        term_ids, term_freqs = self._read(doc_ids, sizes)
        weights = term_freqs.astype(np.float64)
        denominators = self._damping[doc_ids].repeat(sizes)
        denominators += weights
        weights *= K1 + 1
        weights /= denominators
        weights *= idf.take(term_ids)
        return term_ids, weights

    def searcher(
        self, statistics: CorpusStatistics
    ) -> Callable[[int, np.ndarray], Iterator[tuple[int, float]]]:
        """Return a function that finds unused documents sharing a term with a seed in this shard.

        The query is the seed's distinct terms. Hits are sorted by descending score, then by ID.
        """
        idf = statistics.rarity[hash_to_bucket(self.vocabulary(), TERM_BUCKETS)]
        term_ids, weights = self.postings(np.arange(len(self)), idf)
        doc_offsets = sizes_to_offsets(self.sizes)
        term_order = np.argsort(term_ids, kind="stable")
        doc_ids, weights = offsets_to_group_ids(doc_offsets).take(
            term_order
        ), weights.take(term_order)
        doc_freqs = np.bincount(term_ids)
        term_offsets = sizes_to_offsets(doc_freqs)

        def search(seed: int, unused: np.ndarray) -> Iterator[tuple[int, float]]:
            query_terms = term_ids[doc_offsets[seed] : doc_offsets[seed + 1]]
            matches = concat_ranges(term_offsets[query_terms], doc_freqs[query_terms])
            scores = (
                np.bincount(doc_ids.take(matches), weights.take(matches), len(unused))
                * unused
            )
            while scores[top_doc := int(scores.argmax())] > 0:
                yield top_doc, float(scores[top_doc])
                scores[top_doc] = 0

        return search

    def _store(self, term_ids: np.ndarray, term_freqs: np.ndarray) -> None:
        """Bit-pack postings, splitting off the low term ID bits because they compress poorly."""
        self._low_bits = term_ids.astype(np.uint16)
        self._frequency_bits = int(term_freqs.max(initial=0)).bit_length()
        self._rest = downcast_unsigned(
            term_ids >> 16 << self._frequency_bits | term_freqs.astype(np.int64)
        )

    def _read(
        self, doc_ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the term IDs and frequencies of each document's first ``sizes`` postings."""
        indices = concat_ranges(sizes_to_offsets(self.sizes)[doc_ids], sizes)
        packed = self._rest.take(indices)
        term_ids = (packed >> self._frequency_bits).astype(np.int64)
        term_ids <<= 16
        term_ids |= self._low_bits.take(indices)
        return term_ids, packed & ((1 << self._frequency_bits) - 1)


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return downcast_unsigned(np.diff(sorted_values, prepend=np.uint64(0)))
