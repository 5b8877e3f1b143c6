"""A conditional random field (CRF) that detects secrets by BIO-tagging tokens."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstone.llm.adam import Adam
from tillstone.llm.secret_scan import crf
from tillstone.llm.secret_scan.features import TokenSequence, feature_sizes
from tillstone.llm.secret_scan.patterns import Span

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
TAGGED = "tagged"
_TRANSITIONS = "transitions"
# Mini-batch shape: subsequences per training step, and tokens per subsequence.
_STRETCHES, _STRETCH = 192, 32
_MIN_WORD_COUNT = 8
_MAX_VOCABULARY_SIZE = 4000
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


class Example(NamedTuple):
    """A training text with the start and end code point offsets of each secret."""

    text: str
    secrets: Sequence[tuple[int, int]]


@dataclass(frozen=True)
class SecretTagger:
    """A CRF tagger with a vocabulary of sorted word hashes and a tag weight matrix per feature."""

    vocabulary: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, examples: Sequence[Example], steps: int = 300, seed: int = 0
    ) -> SecretTagger:
        """Maximise the conditional likelihood of the examples' tags, with weight decay."""
        sequence = TokenSequence.of(
            pa.array([example.text for example in examples], pa.string())
        )
        tags = _build_target_tags(sequence, examples)
        hashes, counts = np.unique(sequence.hashes[sequence.words], return_counts=True)
        most_frequent = np.argsort(-counts, kind="stable")[:_MAX_VOCABULARY_SIZE]
        vocabulary = np.sort(
            hashes[most_frequent[counts[most_frequent] >= _MIN_WORD_COUNT]]
        )
        features = {
            name: values.astype(np.int16)
            for name, values in sequence.features(vocabulary)
        }
        sizes = {**feature_sizes(vocabulary), _TRANSITIONS: len(TAGS)}
        weights = {
            name: np.zeros((size, len(TAGS)), np.float32)
            for name, size in sizes.items()
        }

        optimiser = Adam(weights)
        rng = np.random.default_rng(seed)
        for step in range(steps):
            starts = rng.integers(len(tags), size=_STRETCHES)
            positions = (starts + np.arange(_STRETCH + 1)[:, None]) % len(tags)
            batch = {name: values[positions[1:]] for name, values in features.items()}
            optimiser.step(
                _compute_gradients(weights, batch, tags[positions]),
                _LEARNING_RATE * (1 - step / steps),
            )
        return cls(vocabulary, weights)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, using Viterbi decoding over the full text."""
        sequence = TokenSequence.of(texts)
        emissions = np.zeros((len(sequence.words), len(TAGS)), np.float32)
        for name, values in sequence.features(self.vocabulary):
            emissions += self.weights[name].take(values, axis=0)
        emissions[np.flatnonzero(sequence.words == 0), BEGIN:] = -np.inf
        path = crf.viterbi(emissions, self.weights[_TRANSITIONS])

        tagged = np.flatnonzero(path)
        start_positions = tagged[
            (path[tagged] == BEGIN) | (path[tagged - 1] == OUTSIDE)
        ]
        end_positions = tagged[path[tagged + 1] != INSIDE]
        starts = sequence.tokens.starts[
            np.searchsorted(sequence.places, start_positions)
        ]
        ends = sequence.tokens.ends[np.searchsorted(sequence.places, end_positions)]
        rows = np.searchsorted(sequence.text_bounds, starts, "right") - 1
        byte_offsets = np.stack([sequence.text_bounds[rows], starts, ends])
        text_starts, starts, ends = _to_code_point_offsets(sequence, byte_offsets)
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, start, end in zip(
            rows, (starts - text_starts).tolist(), (ends - text_starts).tolist()
        ):
            spans[row].append(Span(TAGGED, start, end))
        return spans


def _compute_gradients(
    weights: dict[str, np.ndarray], features: dict[str, np.ndarray], tags: np.ndarray
) -> dict[str, np.ndarray]:
    emissions = sum(
        weights[name].take(values, axis=0) for name, values in features.items()
    )
    d_emissions, d_transitions = crf.gradients(emissions, weights[_TRANSITIONS], tags)
    grad_sums = {_TRANSITIONS: d_transitions}
    tag_grads = np.ascontiguousarray(d_emissions.reshape(-1, len(TAGS)).T)
    for name, values in features.items():
        columns = [
            np.bincount(values.ravel(), grad, len(weights[name])) for grad in tag_grads
        ]
        grad_sums[name] = np.column_stack(columns)
    return {
        name: total / _STRETCHES + _WEIGHT_DECAY * weights[name]
        for name, total in grad_sums.items()
    }


def _to_code_point_offsets(
    sequence: TokenSequence, byte_offsets: np.ndarray
) -> np.ndarray:
    continuations = np.flatnonzero(sequence.tokens.data & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def _build_target_tags(
    sequence: TokenSequence, examples: Sequence[Example]
) -> np.ndarray:
    tags = np.full(len(sequence.words), OUTSIDE)
    starts, ends = _to_code_point_offsets(
        sequence, np.stack([sequence.tokens.starts, sequence.tokens.ends])
    )
    for text_start, example in zip(
        _to_code_point_offsets(sequence, sequence.text_bounds), examples
    ):
        for start, end in example.secrets:
            first_token = np.searchsorted(ends, text_start + start, "right")
            positions = sequence.places[
                first_token : np.searchsorted(starts, text_start + end)
            ]
            tags[positions] = INSIDE
            tags[positions[:1]] = BEGIN
    return tags
