"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

from __future__ import annotations

from itertools import islice

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.support import to_multiset, get_final_plan, make_df
from tillstone.operators.joins import hot_keys, join_many_to_many, lookup
from tillstone.session import fallback_settings


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti", "right", "full"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = [1] * 30 + [None] * 10 + [9] * 10 + [2, 3, 8]
    facts = make_df(spark, "n int, key int", [*enumerate(keys), (0, 1)])
    dimension_rows = [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")]
    dimension = make_df(spark, "key int, name string", dimension_rows)
    salted = lookup(facts, dimension, "key", how)
    unsalted = facts.join(dimension, "key", how)
    assert "_lane" in get_final_plan(salted)
    assert salted.columns == unsalted.columns
    assert to_multiset(salted) == to_multiset(unsalted)


@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_duplicate_rows_are_distributed_across_partitions(spark, hot_key):
    num_rows = 1_500_000
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 50_000)
    facts = spark.range(num_rows, numPartitions=32).select(key.alias("key"))
    counts = facts.groupBy("key").agg(count("*").alias("holders"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with fallback_settings(spark, conf):
        joined = lookup(facts, counts, "key", "full").withColumn(
            "task", spark_partition_id()
        )
        partition_stats = (
            joined.groupBy("task").agg(count("*"), F.max("holders")).collect()
        )
    assert max(row[1] for row in partition_stats) < num_rows / 4


def test_shuffle_output_loss_does_not_drop_or_duplicate_rows(spark, as_if_large):
    ids = spark.range(3000, numPartitions=5).distinct()
    facts = ids.select((col("id") % 3).alias("key"), (col("id") % 7).alias("size"))
    dimension = spark.range(2).toDF("key")
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )

    row_iterator = lookup(facts, dimension, "key", "left").toLocalIterator()
    rows_before_loss = list(islice(row_iterator, 1200))
    map_output_tracker.removeOutputsOnHost(host)

    assert to_multiset([*rows_before_loss, *row_iterator]) == to_multiset(facts)


@pytest.mark.parametrize(("lefts", "rights"), [(40, 1), (1, 40), (12, 12)])
def test_many_to_many_join_distributes_hot_key_on_either_side(
    spark, as_if_large, lefts, rights
):
    left = make_df(spark, "a int, key int", enumerate([1] * lefts + [2, 3, None, None]))
    right = make_df(
        spark, "b int, key int", enumerate([1] * rights + [2, 4, None, None])
    )
    salted = join_many_to_many(left, right, ["key"])
    unsalted = left.join(right, "key")
    assert salted.columns == unsalted.columns
    assert to_multiset(salted) == to_multiset(unsalted)
    assert salted.filter("key = 1").select(spark_partition_id()).distinct().count() > 4


def test_hot_key_count_is_bounded_by_shuffle_partitions(spark, as_if_large):
    many_hot_keys = spark.range(2000).select((col("id") % 100).alias("key"))
    assert hot_keys(many_hot_keys, ["key"]).count() == 8


def test_small_dimension_is_broadcast_without_salting(spark):
    plan = get_final_plan(lookup(spark.range(100), spark.range(10), "id"))
    assert "BroadcastHashJoin" in plan
    assert "_lane" not in plan


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="outer"):
        lookup(spark.range(1), spark.range(1), "id", "outer")
