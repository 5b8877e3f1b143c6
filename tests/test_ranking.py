"""Check that distributed rankings match the equivalent single-task window functions."""

from __future__ import annotations

from bisect import bisect_right

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number, when

from tests.support import to_multiset, make_df
from tillstone.operators.ranking import (
    approximate_rank,
    global_rank,
    number_rows,
    rows_at_group_max,
    top_k_with_ties,
)
from tillstone.operators.slicing import SLICE, slice_hot_groups

pytestmark = pytest.mark.usefixtures("as_if_large")

grouped_values = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "a", "b", None]), st.none() | st.integers(-2, 6)
    ),
    min_size=40,
    max_size=80,
)
SKEWED_TIE_ROWS = [
    ("hot", 9),
    ("a", None),
    ("a", 0),
    *[("hot", 5)] * 60,
    *[(None, None)] * 30,
]


def table(spark, pairs):
    return make_df(
        spark, "n int, key string, x int", [(n, *pair) for n, pair in enumerate(pairs)]
    )


def window_by_x_desc(*keys):
    return Window.partitionBy(*keys).orderBy(desc("x"))


@given(pairs=grouped_values)
@example(pairs=SKEWED_TIE_ROWS)
def test_global_rank(spark, pairs):
    df = table(spark, pairs)
    assert to_multiset(global_rank(df, "x", "r")) == to_multiset(
        df.withColumn("r", F.rank().over(window_by_x_desc()))
    )


@given(pairs=grouped_values)
@example(pairs=SKEWED_TIE_ROWS)
def test_number_rows(spark, pairs):
    df = table(spark, pairs)
    order_by = [desc("x"), asc("n")]
    expected = df.withColumn(
        "r", row_number().over(Window.partitionBy("key").orderBy(order_by))
    )
    assert to_multiset(number_rows(df, ["key"], order_by, "r")) == to_multiset(expected)


@given(pairs=grouped_values, keys=st.sampled_from([(), ("key",)]))
@example(pairs=SKEWED_TIE_ROWS, keys=("key",))
def test_top_k_with_ties(spark, pairs, keys):
    df = table(spark, pairs)
    expected = df.withColumn("r", F.rank().over(window_by_x_desc(*keys))).filter(
        "r <= 3"
    )
    assert to_multiset(top_k_with_ties(df, "x", 3, "r", keys)) == to_multiset(expected)


@given(pairs=grouped_values)
def test_rows_at_group_max_matches_correlated_subquery(spark, pairs):
    df = table(spark, pairs)
    correlated_sql = (
        "SELECT * FROM {t} a WHERE x = (SELECT max(x) FROM {t} b WHERE b.key = a.key)"
    )
    actual = rows_at_group_max(df, ["key"], "x").select(df.columns)
    assert to_multiset(actual) == to_multiset(spark.sql(correlated_sql, t=df))


def test_only_hot_groups_are_sliced(spark):
    df = table(spark, [("cold", 1), *[("hot", 1)] * 400])
    slice_counts = (
        slice_hot_groups(df, ["key"], [asc("n")])
        .groupBy("key", SLICE)
        .count()
        .collect()
    )
    assert [row[SLICE] for row in slice_counts if row.key == "cold"] == [None]
    assert max(row["count"] for row in slice_counts) <= 100


@pytest.mark.parametrize("rows", [1, 7, 30_000])
def test_approximate_rank_is_monotonic_and_within_tolerance_with_many_ties(spark, rows):
    value = when(col("id") % 3 == 0, 0).otherwise(F.hash("id") % 5000).alias("x")
    estimates = sorted(
        approximate_rank(spark.range(rows).select(value), "x", "r").collect()
    )
    values, ranks = zip(*estimates)
    assert list(ranks) == sorted(ranks, reverse=True)
    assert len(set(estimates)) == len(set(values))
    for x, rank in set(estimates):
        assert 1 <= rank <= rows
        assert abs(rank - (1 + rows - bisect_right(values, x))) <= 1 + 0.003 * rows
