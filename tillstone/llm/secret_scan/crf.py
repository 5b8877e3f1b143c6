"""Inference in a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A tag sequence's score is the sum of ``emissions[position, tag]`` and ``transitions[previous, tag]``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np

_BLOCK_SIZE = 128


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the best tag path for one long sequence, with tag 0 as the start and end state.

    The recurrence is sequential, so the input is split into blocks and vectorised across them. The
    first pass scores each block for every pair of preceding and final tags, which determines the
    tags at block boundaries. The second pass fills in the rest. The result matches standard Viterbi.
    """
    length, num_tags = emissions.shape
    num_blocks = length // _BLOCK_SIZE + 1
    log_identity = np.where(np.eye(num_tags, dtype=bool), 0, -np.inf).astype(
        emissions.dtype
    )
    padded = np.vstack(
        [emissions, np.tile(log_identity[0], (num_blocks * _BLOCK_SIZE - length, 1))]
    )
    step_emissions = np.ascontiguousarray(
        padded.reshape(num_blocks, _BLOCK_SIZE, num_tags).transpose(1, 2, 0)
    )

    initial_scores = np.repeat(log_identity[:, :, None], num_blocks, axis=2)
    block_scores = deque(
        _best_scores(initial_scores, step_emissions[:, :, None], transitions), maxlen=1
    ).pop()
    boundary_tags = _best_path(block_scores.transpose(2, 1, 0))

    scores = list(
        _best_scores(log_identity[:, boundary_tags[:-1]], step_emissions, transitions)
    )
    path = np.empty((_BLOCK_SIZE, num_blocks), np.int8)
    path[-1] = boundary_tags[1:]
    for step in reversed(range(_BLOCK_SIZE - 1)):
        path[step] = (scores[step] + transitions.take(path[step + 1], axis=1)).argmax(0)
    return path.T.ravel()[:length]


def _best_scores(
    scores: np.ndarray, step_emissions: np.ndarray, transitions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the best path score for each tag after every step. The first axis is the tag."""
    transition_scores = transitions.reshape(
        *transitions.shape, *[1] * (scores.ndim - 1)
    )
    for emission in step_emissions:
        scores = (scores[:, None] + transition_scores).max(0) + emission
        yield scores


def _best_path(step_transitions: np.ndarray) -> np.ndarray:
    """Return the best tag path, including the initial tag 0, given one score matrix per step."""
    scores = step_transitions[0, 0].astype(np.float64)
    backpointers = []
    for transitions in step_transitions[1:]:
        candidate_scores = scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(0))
        scores = candidate_scores.max(0)
    path = [scores.argmax()]
    for backpointer in reversed(backpointers):
        path.append(backpointer[path[-1]])
    return np.array([0, *reversed(path)])


def gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients with respect to emissions and transitions.

    ``emissions`` has shape (position, sequence, tag). ``tags`` has shape (position + 1, sequence):
    the first row holds the tag preceding each sequence, and the rest hold the ground-truth tags.
    """
    one_hot = np.eye(len(transitions))[tags]
    emission_factors = np.exp(
        emissions - emissions.max(-1, keepdims=True), dtype=np.float64
    )
    transition_factors = np.exp(transitions, dtype=np.float64)
    forward = one_hot.copy()
    backward = np.ones_like(one_hot)
    scales = np.ones_like(emission_factors)
    for position, factor in enumerate(emission_factors):
        unscaled = forward[position] @ transition_factors * factor
        scales[position] = unscaled.sum(-1, keepdims=True)
        forward[position + 1] = unscaled / scales[position]
    emission_factors /= scales
    for position in reversed(range(len(emission_factors))):
        backward[position] = (
            emission_factors[position] * backward[position + 1]
        ) @ transition_factors.T

    expected_counts = (
        np.einsum("pci,pcj->ij", forward[:-1], emission_factors * backward[1:])
        * transition_factors
    )
    observed_counts = np.einsum("pci,pcj->ij", one_hot[:-1], one_hot[1:])
    return (forward * backward - one_hot)[1:], expected_counts - observed_counts
