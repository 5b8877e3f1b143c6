"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tillstone.functions.columns import any_of, column, row_salt
from tillstone.operators.combining import union_by_name
from tillstone.session import shuffle_partitions

ROWS_PER_LANE = 20_000
# Target number of rows per task from each side of a many-to-many join.
ROWS_PER_SIDE = 3_000
SAMPLE_FRACTION = 0.001
# A single task handles a table below this size quickly, so its keys are not worth sampling.
NEGLIGIBLE_BYTES = 1 << 20
_LANES_PER_PARTITION = 4
_LANES = "_lanes"
_LANE = "_lane"

# Maps join types that keep unmatched dimension rows to the join type that yields their other rows.
_KEEPS_DIMENSION = {"right": "inner", "full": "left"}
_JOIN_TYPES = ("inner", "left", "semi", "anti", *_KEEPS_DIMENSION)


@dataclass
class _HotKeySample:
    """Cache entry for a table's hot keys, populated by the first thread to fetch them."""

    rows: pa.Table | None = None
    lock: Lock = field(default_factory=Lock)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform ``facts.join(dimension, on, how)``, handling skewed join keys in ``facts``.

    Small inputs are joined directly and Spark broadcasts what fits. Otherwise hot keys are
    detected by sampling and salted: their fact rows are spread across salt buckets (lanes), and
    only their dimension rows are replicated to each bucket. Adaptive query execution cannot do
    this for a full join, or when one side is aggregated on the join key.

    ``sample_from`` is a materialized table with a similar key distribution, to sample instead of
    ``facts`` when ``facts`` is expensive to compute.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    source = facts if sample_from is None else sample_from
    unsalted = facts.join(dimension, keys, how)
    if _is_negligible(source) or (
        how not in _KEEPS_DIMENSION and _will_be_broadcast(dimension)
    ):
        return unsalted
    hot_keys_df = hot_keys(source, keys)
    if hot_keys_df is None:
        return unsalted
    joined = _salted_join(
        facts, dimension, hot_keys_df, keys, _KEEPS_DIMENSION.get(how, how)
    )
    if how in _KEEPS_DIMENSION:
        fact_keys = facts.select(*map(column, keys)).distinct()
        joined = union_by_name([joined, dimension.join(fact_keys, keys, "anti")])
    return joined.select(*map(column, unsalted.columns))


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform ``left.join(right, keys)``, handling skewed join keys on either or both sides.

    A key's cost is the product of its row counts on the two sides. The most expensive keys, at
    most one per shuffle partition, are salted in two dimensions: each side spreads its rows
    across its own salt buckets and replicates them to every bucket of the other side.
    """
    unsalted = left.join(right, list(keys))
    if _is_negligible(left) and _is_negligible(right):
        return unsalted
    spark = left.sparkSession
    partitions = shuffle_partitions(spark)
    sides = {"_left": left, "_right": right}
    key_columns = [column(key) for key in keys]

    def count_buckets(side: str) -> Column:
        num_buckets = greatest(
            floor(count(side) / (SAMPLE_FRACTION * ROWS_PER_SIDE)), lit(1)
        )
        return least(num_buckets, lit(partitions * _LANES_PER_PARTITION)).alias(side)

    tagged = union_by_name(
        df.select(*key_columns, lit(1).alias(side)) for side, df in sides.items()
    )
    sampled = (
        tagged.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key_columns)
        .agg(*map(count_buckets, sides))
    )
    bucket_pairs = col("_left") * col("_right")
    collected = (
        sampled.filter(bucket_pairs > 1)
        .orderBy(bucket_pairs.desc())
        .limit(partitions)
        .toArrow()
    )
    if collected.num_rows == 0:
        return unsalted
    hot_keys_df = broadcast(spark.createDataFrame(collected, sampled.schema))

    def add_salts(side: str, other: str) -> DataFrame:
        with_buckets = (
            sides[side].join(hot_keys_df, list(keys), "left").fillna(1, list(sides))
        )
        salted = with_buckets.withColumn(
            side, pmod(row_salt(sides[side].columns), side)
        )
        return salted.withColumn(other, explode(sequence(lit(0), col(other) - 1)))

    joined = add_salts("_left", "_right").join(
        add_salts("_right", "_left"), [*keys, *sides]
    )
    return joined.select(*map(column, unsalted.columns))


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys that need multiple salt buckets with their bucket counts, or None if none do.

    Returns at most one key per shuffle partition, since any further key has fewer rows than an
    average partition. The result is collected once so both sides of a join see the same keys,
    and cached for later joins on the same table and key columns.
    """
    if _is_negligible(df):
        return None
    spark = df.sparkSession
    partitions = shuffle_partitions(spark)
    key_columns = [column(key) for key in keys]
    sampled = (
        df.select(*key_columns).sample(SAMPLE_FRACTION, seed=0).groupBy(*key_columns)
    )
    num_buckets = floor(count("*") / (SAMPLE_FRACTION * ROWS_PER_LANE))
    ranked = (
        sampled.agg(num_buckets.alias(_LANES))
        .filter(col(_LANES) > 1)
        .orderBy(desc(_LANES))
    )
    collected = _fetch_cached_sample(ranked.limit(partitions), _estimated_bytes(df))
    if collected.num_rows == 0:
        return None
    capped = least(col(_LANES), lit(partitions * _LANES_PER_PARTITION))
    return spark.createDataFrame(collected, ranked.schema).withColumn(_LANES, capped)


def _fetch_cached_sample(query: DataFrame, input_bytes: int) -> pa.Table:
    """Run a sampling query unless cached. A stale sample affects balance but not correctness."""
    app_id = query.sparkSession.sparkContext.applicationId
    sample = _get_cache_entry(
        (app_id, query.semanticHash(), query.schema.json(), input_bytes)
    )
    with sample.lock:
        if sample.rows is None:
            sample.rows = query.toArrow()
        return sample.rows


@lru_cache(maxsize=64)
def _get_cache_entry(query: Hashable) -> _HotKeySample:
    return _HotKeySample()


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_negligible(df: DataFrame) -> bool:
    return _estimated_bytes(df) < NEGLIGIBLE_BYTES


def _will_be_broadcast(df: DataFrame) -> bool:
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys_df: DataFrame,
    keys: list[str],
    how: str,
) -> DataFrame:
    num_buckets = coalesce(col(_LANES), lit(1))
    salt = row_salt(facts.columns)
    # Null keys never match, so their rows can go to any partition.
    has_null_key = any_of(column(key).isNull() for key in keys)
    bucket = when(has_null_key, salt).otherwise(pmod(salt, num_buckets))
    salted = facts.join(broadcast(hot_keys_df), keys, "left").withColumn(_LANE, bucket)
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    replicated = dimension.join(broadcast(hot_keys_df), keys, "left").withColumn(
        _LANE, all_buckets
    )
    return (
        salted.drop(_LANES)
        .join(replicated.drop(_LANES), [*keys, _LANE], how)
        .drop(_LANE)
    )
