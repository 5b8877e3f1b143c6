"""Test the encoder against the reference tokenizer and the histogram against brute-force sums."""

from __future__ import annotations

import math
import os
from fractions import Fraction
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_vocabulary,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset
from tillstone.llm import encoding, token_counts
from tillstone.llm.encoding import Encoder

CHARACTERS = " \n\t.,'aZ7é東😀\u00a0\u0085\u2003\x1c京、。「"
FRAGMENTS = [*CHARACTERS, "東。", "  ", "'s", "'ll", " the", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()
)


@cache
def both(name: str = encoding.DEFAULT_TOKENIZER) -> tuple[Encoder, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Encoder.from_file(path), Tokenizer.from_file(path)


def assert_matches_tokenizer(texts, encoder: Encoder, tokenizer: Tokenizer) -> None:
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.lengths(pa.array(texts, pa.string())).to_pylist() == list(
        map(len, expected)
    )


@pytest.fixture(scope="module")
def counted(spark):
    rng = Random(0)
    words = generate_vocabulary(rng, 50)
    rows = with_edge_case_rows(
        [generate_text(rng, words, rng.randint(0, 40)) for _ in range(90)]
    )
    encoder, tokenizer = both()
    lengths = sorted(len(tokenizer.encode(text or "").ids) for _, text in rows)
    return lengths, token_counts.length_histogram(documents(spark, rows), encoder)


@settings(max_examples=600)
@given(TEXTS_STRATEGY)
def test_splitting_texts_preserves_token_ids(texts):
    assert_matches_tokenizer(texts, *both())


def test_long_texts_encode_correctly_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 4000)
    rng = Random(1)
    words = generate_vocabulary(rng, 5000)
    for _ in range(3):
        assert_matches_tokenizer(
            [generate_text(rng, words, 30_000), "x" * 100_000], *both()
        )


def test_other_tokenizer_types_fall_back_to_unsplit_texts():
    assert_matches_tokenizer(
        [*EDGE_CASE_TEXTS, "Dr. Who, isn't it?"], *both("word_bpe_49k.json")
    )


def test_histogram_has_cumulative_totals_per_length(counted):
    lengths, histogram = counted
    assert to_multiset(histogram) == to_multiset(
        (
            length,
            lengths.count(length),
            sum(other > length for other in lengths),
            sum(other for other in lengths if other > length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length in set(lengths)
    )
    assert tuple(token_counts.summarize_histogram(histogram).first()) == (
        100,
        sum(lengths),
        lengths[-1],
    )


def test_quantiles_avoid_float_rounding_errors(counted):
    lengths, histogram = counted
    quantiles = [0, 0.07, 0.14, 0.28, 0.5, 0.55, 0.999, 1]
    indices = (
        max(math.ceil(Fraction(str(quantile)) * len(lengths)) - 1, 0)
        for quantile in quantiles
    )
    expected = [
        (quantile, lengths[index]) for quantile, index in zip(quantiles, indices)
    ]
    assert to_multiset(
        token_counts.length_quantiles(histogram, quantiles)
    ) == to_multiset(expected)


@pytest.mark.parametrize("limits", [None, [0, 7, 7, 64, 10**12]])
def test_truncated_totals_for_any_limit(counted, limits, as_if_large):
    lengths, histogram = counted
    expected = (
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
        )
        for limit in set(limits or range(lengths[-1] + 1))
    )
    assert to_multiset(token_counts.truncated_totals(histogram, limits)) == to_multiset(
        expected
    )


def test_empty_corpus_has_zero_totals(spark):
    histogram = token_counts.length_histogram(documents(spark, []), both()[0])
    assert (
        histogram.count()
        == token_counts.length_quantiles(histogram, [0.5]).count()
        == 0
    )
    assert to_multiset(token_counts.summarize_histogram(histogram)) == to_multiset(
        [(0, 0, 0)]
    )
    assert to_multiset(token_counts.truncated_totals(histogram, [8])) == to_multiset(
        [(8, 0, 0, 0)]
    )
