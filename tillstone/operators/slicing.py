"""Ordered window computations on skewed groups that are too large for one task.

A window function sends a whole group to one task. To avoid this, large groups are first
range-partitioned into consecutive slices. Windows then run per slice, and each slice is offset by
the totals of its group's preceding slices. Sampling only affects how balanced the slices are;
the results are exact regardless of the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, zeroifnull
from pyspark.sql.window import WindowSpec

from tillstone.functions.columns import column, row_salt
from tillstone.operators.combining import union_by_name
from tillstone.operators.joins import hot_keys
from tillstone.sources.scratch import materialize

SLICE = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition the rows into similarly sized slices and add the partition id as ``SLICE``.

    Tied rows may fall on either side of a boundary. The result is materialized because the
    boundaries would change on each recomputation.
    """
    partitioned_df = df.withColumn("_salt", row_salt(df.columns)).repartitionByRange(
        *order_by, "_salt"
    )
    return materialize(
        partitioned_df.drop("_salt").withColumn(SLICE, spark_partition_id())
    )


def slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Prepare ``df`` for ``running_totals`` by adding ``SLICE``, which is null for small groups.

    If there are no hot keys, ``df`` is returned unchanged. Slices remain valid if rows are later
    filtered out. If ``df`` is expensive to compute, pass a materialized table with a similar key
    distribution as ``sample_from`` so that ``df`` is computed only once.
    """
    hot_keys_df = hot_keys(df if sample_from is None else sample_from, keys)
    if hot_keys_df is None:
        return df
    hot_groups_df = broadcast(hot_keys_df.select(_group_key(keys).alias("_hot")))
    is_hot = _group_key(keys) == col("_hot")
    input_df = df if sample_from is None else materialize(df)
    sliced_df = assign_range_slices(
        input_df.join(hot_groups_df, is_hot, "semi"), [*map(column, keys), *order_by]
    )
    return union_by_name([sliced_df, input_df.join(hot_groups_df, is_hot, "anti")])


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total for each named amount, excluding the current row."""
    is_sliced = SLICE in df.columns
    window = _preceding_rows_window([*keys, SLICE] if is_sliced else keys, order_by)
    totals_df = df.withColumns(
        {
            name: zeroifnull(F.sum(amount).over(window))
            for name, amount in amounts.items()
        }
    )
    if not is_sliced:
        return totals_df

    slice_key = _group_key([*keys, SLICE])
    offset_window = _preceding_rows_window(keys, [SLICE])
    offsets = struct(*(F.sum(name).over(offset_window).alias(name) for name in amounts))
    # Safe to broadcast: one row per slice plus one per hot group, at most twice the number of
    # shuffle partitions in total.
    offsets_df = (
        df.filter(col(SLICE).isNotNull())
        .groupBy(*keys, SLICE)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(slice_key.alias("_piece"), offsets.alias("_carry"))
    )
    return (
        totals_df.join(broadcast(offsets_df), slice_key == col("_piece"), "left")
        .withColumns(
            {name: col(name) + zeroifnull(col("_carry")[name]) for name in amounts}
        )
        .drop("_piece", "_carry")
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a struct for null-safe equality."""
    return struct(*map(column, keys))
