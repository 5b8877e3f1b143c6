"""Tests for the table profiling, cleaning and update operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col

from tests.support import to_multiset, make_df
from tillstone.operators.changes import latest_per_key, rows_not_in, update_where
from tillstone.operators.cleaning import drop_columns, fill_missing
from tillstone.operators.profiling import (
    describe_columns,
    head,
    null_counts,
    shape,
    tail,
)
from tillstone.operators.sketches import estimate_distinct


@pytest.fixture
def gappy(spark):
    rows = [(1, math.nan, ""), (2, None, None), (3, 2.5, "x")]
    return make_df(spark, "id int, `net.price` double, note string", rows)


def test_columns_are_described_in_order(gappy):
    assert [tuple(row) for row in describe_columns(gappy).collect()] == [
        ("id", 1, "int"),
        ("net.price", 2, "double"),
        ("note", 3, "string"),
    ]
    assert tuple(shape(gappy).first()) == (3, 3)


def test_null_counts_include_nan_but_not_empty_strings(gappy):
    assert [row.null_count for row in null_counts(gappy).collect()] == [0, 2, 1]


def test_head_and_tail_return_rows_in_ascending_order(gappy):
    assert [row.id for row in head(gappy, ["id"], 2).collect()] == [1, 2]
    assert [row.id for row in tail(gappy, ["id"], 2).collect()] == [2, 3]


def test_string_fill_value_casts_numeric_column_to_string(gappy):
    filled = fill_missing(gappy, {"net.price": "ask"})
    assert [row["net.price"] for row in filled.collect()] == ["ask", "ask", "2.5"]


def test_unknown_columns_raise_value_error(gappy):
    with pytest.raises(ValueError, match="videos"):
        drop_columns(gappy, "videos")
    with pytest.raises(ValueError, match="discount"):
        fill_missing(gappy, {"discount": 0})


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (5, 3), (None, 4)])
    swapped = update_where(df, col("a") < col("b"), {"a": col("b"), "b": col("a")})
    assert to_multiset(swapped) == to_multiset([(2, 1), (5, 3), (None, 4)])


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [("k", "old", 1), ("k", None, 2), ("k", "undated", None)]
    latest = latest_per_key(
        make_df(spark, "id string, name string, at int", rows), "id", ["at"]
    )
    assert to_multiset(latest) == to_multiset([("k", None, 2)])


def test_rows_not_in_uses_null_safe_equality(spark):
    existing = make_df(spark, "a int, x double", [(None, math.nan), (1, None)])
    incoming = make_df(
        spark, "a int, x double", [(None, math.nan), (1, None), (None, None)]
    )
    assert to_multiset(rows_not_in(incoming, existing)) == to_multiset([(None, None)])


def test_distinct_estimates_are_accurate_regardless_of_duplicates_and_partitioning(
    spark,
):
    def estimate(num_rows, num_partitions):
        df = spark.range(num_rows, numPartitions=num_partitions)
        return estimate_distinct(df, [], {"n": col("id") % 100_000}, {}).first().n

    assert (
        estimate(100_000, 1) == estimate(300_000, 7) == pytest.approx(100_000, rel=0.03)
    )
