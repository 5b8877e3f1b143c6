"""Skew-resistant ranking and top-k operators that spread large groups and ties across tasks.

Ranks are in descending order, with nulls last. These operators scan their input more than once,
so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from tillstone.functions.columns import column
from tillstone.operators.joins import lookup
from tillstone.operators.slicing import (
    SLICE,
    assign_range_slices,
    running_totals,
    slice_hot_groups,
)


def global_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add SQL's ``rank()`` over the whole table: ties share a rank and leave a gap.

    Rows are range-partitioned into slices, ranked within each slice, and offset by the row count
    of the preceding slices. Tied rows can span several slices, in which case they all keep the
    rank of the first row in the tie.
    """
    sort_order = column(value).desc_nulls_last()
    sliced_df = assign_range_slices(df, [sort_order])
    slice_window = Window.partitionBy(SLICE).orderBy(sort_order)
    ranked_df = sliced_df.withColumn("_rank", F.rank().over(slice_window))
    rank = expr("if(_rank = 1, _opening_rank, _rows_before + _rank)")
    joined_df = ranked_df.join(broadcast(_slice_offsets(ranked_df, value)), SLICE)
    return joined_df.select(*map(column, df.columns), rank.alias(name))


def approximate_rank(
    df: DataFrame, value: str, name: str, n_bins: int = 500
) -> DataFrame:
    """Add an approximate rank for a finite, non-null numeric column, without sorting the rows.

    Values are bucketed into ``n_bins`` approximate quantiles. The error is at most about
    ``1.1 / n_bins`` of the row count. Equal values get equal ranks, and a larger value never
    ranks behind a smaller one.
    """
    numeric_df = df.withColumn("_number", column(value).cast("double") + 0.0)
    probabilities = expr(
        f"array({', '.join(f'{i / n_bins}D' for i in range(1, n_bins))})"
    )
    quantiles, n_rows = numeric_df.agg(
        percentile_approx("_number", probabilities, 10 * n_bins), count("*")
    ).first()
    quantiles = quantiles or [0.0]
    lower_bounds = [-math.inf, *sorted(set(quantiles))]
    ranks = (
        1 + n_rows * (len(quantiles) - bisect_right(quantiles, x)) // n_bins
        for x in lower_bounds
    )
    bucket_ranks = expr(f"array({', '.join(f'{rank}L' for rank in ranks)})")
    bucketizer = Bucketizer(
        splits=[*lower_bounds, math.inf], inputCol="_number", outputCol="_bucket"
    )
    rank = get(bucket_ranks, col("_bucket").cast("int"))
    return bucketizer.transform(numeric_df).select(
        *map(column, df.columns), rank.alias(name)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add SQL's ``row_number()`` per group, splitting large groups across tasks."""
    sliced_df = slice_hot_groups(df, keys, order_by, sample_from)
    indexed_df = running_totals(sliced_df, keys, order_by, {name: lit(1)})
    return indexed_df.withColumn(name, col(name) + 1).drop(SLICE)


def top_k_with_ties(
    df: DataFrame, value: str, k: int, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose rank within their group is at most ``k``, including ties.

    Only each task's top ``k`` rows per group are shuffled to find the qualifying values and
    their ranks. These are then joined back to the input to select all matching rows.
    """
    join_key = struct(*map(column, [*keys, value]))
    window = Window.partitionBy(*keys).orderBy(column(value).desc_nulls_last())
    top_values_df = (
        df.select(join_key.alias("_level"), row_number().over(window).alias(name))
        .filter(col(name) <= k)
        .groupBy("_level")
        .agg(F.min(name).cast("bigint").alias(name))
    )
    return lookup(df.withColumn("_level", join_key), top_values_df, "_level").drop(
        "_level"
    )


def rows_at_group_max(
    df: DataFrame, keys: Sequence[str], value: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows with the maximum value in each group, including ties.

    Null keys and values never match. See ``lookup`` for ``sample_from``.
    """
    group_max_df = df.groupBy(*keys).agg(F.max(value).alias(value))
    return lookup(df, group_max_df, [*keys, value], "semi", sample_from)


def _slice_offsets(ranked_df: DataFrame, value: str) -> DataFrame:
    """Compute each slice's row offset and the global rank of its first value.

    The result has one row per shuffle partition regardless of table size, so it is safe to
    process in a single task and to broadcast.
    """
    value_struct = struct(column(value))
    slice_stats_df = ranked_df.groupBy(SLICE).agg(
        count("*").alias("rows"),
        min_by(value_struct, "_rank").alias("opening"),
        max_by(value_struct, "_rank").alias("closing"),
        F.max("_rank").alias("last_rank"),
    )
    offset = col("_rows_before")
    window = Window.orderBy(SLICE)
    closing_rank = F.min(offset + col("last_rank")).over(Window.partitionBy("closing"))
    continues_tie = lag("closing").over(window) == col("opening")
    opening_rank = when(continues_tie, lag("closing_rank").over(window)).otherwise(
        offset + 1
    )
    return (
        slice_stats_df.withColumn(
            "_rows_before", F.sum("rows").over(window) - col("rows")
        )
        .withColumn("closing_rank", closing_rank)
        .select(SLICE, offset, opening_rank.alias("_opening_rank"))
    )
