"""Approximate distinct counts that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillstone.functions.columns import column

# A Theta sketch keeps the 2 ** 14 smallest hashes. It is exact up to that many distinct values,
# then accurate to 0.8% (one standard error), regardless of row order or duplicates.
_HLL_PRECISION = 14
_MERGE_BUCKETS = 512


def estimate_distinct(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute approximate distinct counts of ``values`` and exact counts of ``counts`` per group.

    Nulls are ignored. Sketches are merged in two stages. Otherwise one task would receive a
    group's sketch from every scan task, which is hundreds of gigabytes on a very large table.
    """
    bucket = (spark_partition_id() % _MERGE_BUCKETS).alias("_lane")
    # Hash first so that the sketch accepts every data type, as well as empty strings.
    hashes = {
        name: when(value.isNotNull(), xxhash64(value)) for name, value in values.items()
    }
    partial_agg_df = (
        df.select("*", bucket)
        .groupBy(*keys, "_lane")
        .agg(
            *(count(value).alias(name) for name, value in counts.items()),
            *(
                theta_sketch_agg(hashed, _HLL_PRECISION).alias(name)
                for name, hashed in hashes.items()
            ),
        )
    )
    return partial_agg_df.groupBy(*keys).agg(
        *(coalesce(F.sum(column(name)), lit(0)).alias(name) for name in counts),
        *(
            theta_sketch_estimate(theta_union_agg(column(name), _HLL_PRECISION)).alias(
                name
            )
            for name in values
        ),
    )
