"""Test impact-ordered top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df
from tillstone.llm.search.impact_index import ImpactIndex
from tillstone.llm.search.top_k import quantize, top_k

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


@settings(max_examples=300)
@given(
    st.integers(0, 9999),
    st.integers(1, 300),
    st.integers(0, 12),
    st.sampled_from([1, 3, 500, 10**8]),
    st.sampled_from([1, 4, 32]),
    st.integers(1, 12),
)
def test_results_are_exact_for_any_quantization(seed, count, dim, max_value, levels, k):
    rng = np.random.default_rng(seed)
    query, *rows = rng.integers(-max_value, max_value + 1, (count + 1, dim))
    vectors = np.array(rows) * (rng.random((count, dim)) < rng.random())
    is_candidate = rng.random(count) < 0.9
    scores = vectors @ query
    expected = sorted(
        np.flatnonzero(is_candidate), key=lambda row: (-scores[row], row)
    )[:k]
    result = ImpactIndex(vectors, levels).search(query, k, is_candidate)
    assert result.rows.tolist() == expected
    assert result.scores.tolist() == scores[expected].tolist()


def test_early_termination_skips_low_impact_segments():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (4000, 32))
    query = np.array([900, -700, *[3] * 30])
    result = ImpactIndex(vectors, 32).search(query, 10, np.ones(4000, bool))
    assert (
        result.rows.tolist()
        == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
    )
    assert 0 < result.postings < vectors.size / 4


def test_search_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        ImpactIndex(np.full((2, 2), 2**40), 8).search(
            np.full(2, 2**40), 1, np.ones(2, bool)
        )


@pytest.mark.parametrize(("shard_size", "block_size"), [(10_000, 10_000), (90, 10)])
def test_top_k_matches_brute_force_across_shard_and_block_sizes(
    spark, shard_size, block_size
):
    embeddings = (
        np.random.default_rng(1).normal(size=(300, 6)).astype(np.float32).tolist()
    )
    valid_rows = list(
        enumerate(
            [*embeddings, *[embeddings[0]] * 150, [0.0] * 6, [], [9.0], [-1e-9] * 8],
            -10,
        )
    )
    invalid_rows = [
        (1000, None),
        (1010, [1.0, None]),
        (1020, [math.nan]),
        (1030, [-math.inf]),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(
            spark,
            EMBEDDING_SCHEMA,
            [*valid_rows, *invalid_rows, valid_rows[0], (None, [1.0])],
        )
    )
    vectors_df = quantize(embeddings_df)
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        True,
        shard_size,
        block_size,
    )

    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in valid_rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 10 == 0):
        scores = {
            i: sum(a * b for a, b in zip(quantized[query_id], v))
            for i, v in quantized.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:5]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_small_and_empty_tables(spark):
    two_row_df = quantize(
        make_df(spark, EMBEDDING_SCHEMA, [(1, [1.0]), (2, [-0.5])]), scale=2
    )
    empty_df = quantize(make_df(spark, EMBEDDING_SCHEMA, []))
    one_row_df = two_row_df.filter("vec_id = 1")
    assert to_multiset(top_k(two_row_df, one_row_df, shard_size=1)) == to_multiset(
        [(1, 1, 2, -2)]
    )
    assert to_multiset(top_k(two_row_df, one_row_df, exclude_own=False)) == to_multiset(
        [(1, 1, 1, 4), (1, 2, 2, -2)]
    )
    for vectors_df, queries_df in [
        (one_row_df, one_row_df),
        (empty_df, two_row_df),
        (two_row_df, empty_df),
    ]:
        assert top_k(vectors_df, queries_df).collect() == []
