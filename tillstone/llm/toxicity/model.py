"""The toxicity model: word and character n-gram embeddings that feed the recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstone.llm.arrays import (
    sizes_to_offsets,
    hash_to_bucket,
    offsets_to_group_ids,
    lookup_sorted,
    concat_ranges,
    reduce_groups,
    hash_integers,
)
from tillstone.llm.toxicity.network import AttentiveGru, sigmoid
from tillstone.llm.words import (
    sliding_uint64_view,
    to_delimited_bytes,
    hash_spans,
    split_words,
)

# Words get a boundary marker at each end and are split into overlapping n-grams of this many bytes.
NGRAM_BYTES = 5
NGRAM_BUCKETS = 1 << 18
# Curly quotes, dashes and similar characters, which separate words like ASCII punctuation.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM\p{So}]"
_WINDOW_BATCH_SIZE = 256
_WORD_BATCH_SIZE = 8192


@dataclass(frozen=True)
class Windows:
    """Sliding windows that cover every word in a batch of texts.

    ``words`` indexes into ``spellings``, whose last entry is the empty token that pads short texts.
    ``bounds`` holds the offsets that group the windows by text.
    """

    spellings: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    width: int

    @classmethod
    def over(cls, texts: pa.Array, width: int, stride: int) -> Windows:
        """Build a window every ``stride`` words, aligning the last one with the end of the text."""
        tokenized = split_words(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
            )
        )
        word_ids, distinct_words = tokenized.distinct()
        max_starts = np.maximum(np.diff(tokenized.bounds) - width, 0)
        counts = np.where(np.diff(tokenized.bounds) > 0, 1 - (-max_starts // stride), 0)
        offsets = sizes_to_offsets(counts)
        text_ids = offsets_to_group_ids(offsets)
        starts = tokenized.bounds[text_ids] + np.minimum(
            concat_ranges(0, counts) * stride, max_starts[text_ids]
        )
        ends = np.minimum(starts + width, tokenized.bounds[text_ids + 1])
        padded_words = pa.concat_arrays(
            [distinct_words, pa.array([b""], distinct_words.type)]
        )
        padded_ids = np.append(word_ids, np.int32(len(distinct_words)))
        return cls(padded_words, padded_ids, starts, ends, offsets, width)

    def take(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return the word ids of the selected windows, one window per row."""
        positions = self.starts[indices, None] + np.arange(self.width)
        return self.words[np.where(positions < self.ends[indices, None], positions, -1)]


@dataclass(frozen=True)
class WordFeatures:
    """Indices into the word and n-gram embedding tables. ``bounds`` groups the n-grams by word."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: np.ndarray) -> WordFeatures:
        """Extract features. Hashes not in the sorted ``vocabulary`` map to ``len(vocabulary)``."""
        data, offsets = to_delimited_bytes(words)
        word_rows = lookup_sorted(
            vocabulary, hash_spans(data, offsets[:-1], offsets[1:] - 1)
        )
        counts = np.maximum(np.diff(offsets) + 2 - NGRAM_BYTES, 0)
        byte_windows = sliding_uint64_view(np.concatenate([data[-1:], data]))
        ngrams = byte_windows[concat_ranges(offsets[:-1], counts)] & np.uint64(
            (1 << 8 * NGRAM_BYTES) - 1
        )
        return cls(
            word_rows,
            hash_to_bucket(hash_integers(ngrams), NGRAM_BUCKETS),
            sizes_to_offsets(counts),
        )

    @property
    def gram_weights(self) -> np.ndarray:
        """The scale factor that normalises each word's summed n-gram embeddings for word length."""
        return np.maximum(np.diff(self.bounds), 1).astype(np.float32)[:, None] ** -0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its size depends on its settings, not on the corpus."""

    vocabulary: np.ndarray
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: AttentiveGru
    window: int
    stride: int

    def embed(self, features: WordFeatures) -> np.ndarray:
        """Concatenate each word's embedding with its pooled n-gram embedding."""
        ngram_vectors = self.gram_vectors.take(features.gram_rows, axis=0)
        pooled = (
            reduce_groups(np.add, ngram_vectors, features.bounds)
            * features.gram_weights
        )
        return np.hstack([self.word_vectors.take(features.word_rows, axis=0), pooled])

    def window_logits(self, windows: Windows) -> np.ndarray:
        """Compute the logit of every window."""
        inputs = [
            self.embed(WordFeatures.of(windows.spellings[batch_slice], self.vocabulary))
            for batch_slice in _batch_slices(len(windows.spellings), _WORD_BATCH_SIZE)
        ]
        projected = self.network.project(np.concatenate(inputs))
        logits = np.empty(len(windows.starts))
        for batch_slice in _batch_slices(len(logits), _WINDOW_BATCH_SIZE):
            logits[batch_slice] = self.network.logits(
                projected, windows.take(batch_slice)
            )
        return logits

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's highest window toxicity probability, or 0 if it has no words."""
        windows = Windows.over(texts, self.window, self.stride)
        probabilities = sigmoid(self.window_logits(windows))
        return pa.array(reduce_groups(np.maximum, probabilities, windows.bounds))


def _batch_slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]
