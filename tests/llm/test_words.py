"""Test the array and word-splitting helpers against pure Python equivalents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstone.llm.arrays import (
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
    reduce_groups,
)
from tillstone.llm.words import split_words

TEXTS_STRATEGY = st.lists(st.none() | st.text("aB9_ é\n東", max_size=30), max_size=12)


@settings(max_examples=200)
@given(TEXTS_STRATEGY, st.integers(0, 12))
def test_split_words_matches_regex_on_sliced_batches(texts, offset):
    tokenized = split_words(pa.array(texts, pa.string())[offset:])
    word_ids, vocabulary = tokenized.distinct()
    words = vocabulary.take(word_ids).to_pylist()
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (t or "").encode().lower()) for t in texts
    ]
    assert [
        words[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == expected[offset:]
    assert (
        len(set(zip(words, tokenized.hashes())))
        == len(set(words))
        == len(set(tokenized.hashes()))
    )


@settings(max_examples=100)
@given(st.lists(st.integers(0, 9), max_size=12))
def test_handles_empty_groups_at_any_position(counts):
    sizes = np.array(counts, np.int64)
    values = concat_ranges(0, sizes)
    assert values.tolist() == [value for count in counts for value in range(count)]
    max_per_group = reduce_groups(np.maximum, values, sizes_to_offsets(sizes), empty=-1)
    assert max_per_group.tolist() == [count - 1 for count in counts]


def test_batches_respect_size_limit_unless_single_item_exceeds_it():
    sizes = np.array([2, 3, 9, 1, 1, 4])
    assert [sizes[batch].tolist() for batch in iter_batch_slices(sizes, 5)] == [
        [2, 3],
        [9],
        [1, 1],
        [4],
    ]
