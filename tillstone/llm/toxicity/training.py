"""Train the toxicity model from document-level labels.

A toxic text has at least one toxic window, and a clean text has none. As in multiple-instance
learning, training alternates between finding each text's highest-scoring window and fitting the
network to those windows. Per-class word and n-gram counts provide the initial scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstone.llm.adam import Adam
from tillstone.llm.arrays import flatten_bytes, offsets_to_group_ids, concat_ranges
from tillstone.llm.toxicity.model import (
    NGRAM_BUCKETS,
    ToxicityModel,
    Windows,
    WordFeatures,
)
from tillstone.llm.toxicity.network import AttentiveGru, scatter_add
from tillstone.llm.words import hash_spans

# Among thousands of features, some correlate with a class by chance, so use a strict z-score.
_WILSON_Z_SCORE = 3.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training sample limits, model dimensions and training hyperparameters."""

    max_texts_per_class: int = 2000
    max_bytes_per_class: int = 6 << 20
    max_vocabulary: int = 100_000
    window: int = 64
    stride: int = 48
    embedding_size: int = 8
    units: int = 12
    passes: int = 4
    steps_per_pass: int = 50
    batch_size: int = 48
    network_rate: float = 0.03
    embedding_rate: float = 5.0
    dropout: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be from 1 to window, or some words would go unread"
            )


def train(
    texts: pa.Array, toxic: Sequence[bool], settings: ToxicitySettings
) -> ToxicityModel:
    """Fit a model. It scores everything 0 unless both classes have a text with words."""
    rng = np.random.default_rng(settings.seed)
    is_toxic = np.array(toxic, bool)
    windows = Windows.over(texts, settings.window, settings.stride)
    model = _initialize_model(windows, is_toxic, settings, rng)
    labels = is_toxic[offsets_to_group_ids(windows.bounds)]
    if labels.all() or not labels.any():
        model.network.weights["bias"][:] = -np.inf
        return model

    optimiser = Adam(model.network.weights)
    clean_windows = np.flatnonzero(~labels)
    samples_per_pool = max(1, settings.batch_size // 3)
    for pass_index in range(settings.passes):
        scores = (
            model.window_logits(windows)
            if pass_index
            else _initial_window_scores(model, windows)
        )
        top_windows = _argmax_per_text(scores, windows.bounds)
        pools = (
            top_windows[labels[top_windows]],
            top_windows[~labels[top_windows]],
            clean_windows,
        )
        lr_scale = 1 - pass_index / settings.passes
        for _ in range(settings.steps_per_pass):
            batch = np.concatenate(
                [rng.choice(pool, samples_per_pool) for pool in pools]
            )
            word_ids, inverse = np.unique(windows.take(batch), return_inverse=True)
            features = WordFeatures.of(
                windows.spellings.take(word_ids), model.vocabulary
            )
            keep_mask = _dropout_mask(len(word_ids), settings, rng)
            d_weights, d_inputs = model.network.gradients(
                model.embed(features) * keep_mask,
                inverse.reshape(len(batch), -1),
                labels[batch],
            )
            optimiser.step(d_weights, lr_scale * settings.network_rate)
            _update_embeddings(
                model,
                features,
                -lr_scale * settings.embedding_rate * d_inputs * keep_mask,
            )
    return model


def _initialize_model(
    windows: Windows,
    is_toxic: np.ndarray,
    settings: ToxicitySettings,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Create a random network with embeddings that hold only each feature's log-odds score."""
    features = WordFeatures.of(windows.spellings, np.zeros(0, np.uint64))
    ngrams_per_word = np.diff(features.bounds)
    word_counts = np.zeros((2, len(windows.spellings)))
    ngram_counts = np.zeros((2, NGRAM_BUCKETS))
    for label, start, end in zip(
        is_toxic.astype(int), windows.bounds, windows.bounds[1:]
    ):
        if start < end:
            word_ids = windows.words[windows.starts[start] : windows.ends[end - 1]]
            ngram_ids = features.gram_rows[
                concat_ranges(features.bounds[word_ids], ngrams_per_word[word_ids])
            ]
            # Indexed addition counts a repeated index once, so these are document frequencies.
            word_counts[label, word_ids] += 1
            ngram_counts[label, ngram_ids] += 1

    data, offsets = flatten_bytes(windows.spellings)
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    doc_frequency = word_counts.sum(0)
    vocab_ids = np.argsort(-doc_frequency, kind="stable")[: settings.max_vocabulary]
    vocab_ids = vocab_ids[doc_frequency[vocab_ids] > 1]
    vocab_ids = vocab_ids[np.argsort(hashes[vocab_ids])]

    word_vectors = np.zeros((len(vocab_ids) + 1, settings.embedding_size), np.float32)
    ngram_vectors = np.zeros((NGRAM_BUCKETS, settings.embedding_size), np.float32)
    word_vectors[:-1, 0] = _log_odds_lower_bound(word_counts)[vocab_ids]
    ngram_vectors[:, 0] = _log_odds_lower_bound(ngram_counts) / 2
    network = AttentiveGru.at_random(2 * settings.embedding_size, settings.units, rng)
    return ToxicityModel(
        hashes[vocab_ids],
        word_vectors,
        ngram_vectors,
        network,
        settings.window,
        settings.stride,
    )


def _log_odds_lower_bound(counts: np.ndarray) -> np.ndarray:
    """Return each feature's toxicity log-odds gain over the base rate, from a Wilson lower bound."""
    clean, toxic = counts
    total = clean + toxic
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * np.sqrt(
        toxic * clean / np.maximum(total, 1) + z_squared / 4
    )
    base_rate = (toxic.sum() + 1) / (total.sum() + 2)
    lower_bound = np.maximum(
        (toxic + z_squared / 2 - margin) / (total + z_squared), base_rate
    )
    return np.log(lower_bound / (1 - lower_bound) * (1 - base_rate) / base_rate)


def _initial_window_scores(model: ToxicityModel, windows: Windows) -> np.ndarray:
    word_scores = model.embed(WordFeatures.of(windows.spellings, model.vocabulary)).sum(
        1
    )
    return word_scores[windows.take(slice(None))].max(1)


def _argmax_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.lexsort((values, offsets_to_group_ids(offsets)))[
        offsets[1:][np.diff(offsets) > 0] - 1
    ]


def _dropout_mask(
    num_words: int, settings: ToxicitySettings, rng: np.random.Generator
) -> np.ndarray:
    """Build a mask that drops the word vector of some words and the n-gram vector of others."""
    samples = rng.random(num_words)
    keep_mask = np.column_stack(
        [samples >= settings.dropout, samples < 1 - settings.dropout]
    )
    return np.repeat(keep_mask, settings.embedding_size, axis=1)


def _update_embeddings(
    model: ToxicityModel, features: WordFeatures, updates: np.ndarray
) -> None:
    word_updates, pooled_updates = np.hsplit(updates, 2)
    scatter_add(model.word_vectors, features.word_rows, word_updates)
    model.word_vectors[-1] = 0
    ngram_updates = (pooled_updates * features.gram_weights)[
        offsets_to_group_ids(features.bounds)
    ]
    scatter_add(model.gram_vectors, features.gram_rows, ngram_updates)
