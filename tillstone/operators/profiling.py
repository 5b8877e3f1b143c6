"""DataFrame profiling: shape, column statistics, null counts, head and tail."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from tillstone.functions.columns import column
from tillstone.functions.missing import null_if_missing
from tillstone.operators.combining import union_by_name
from tillstone.operators.sketches import estimate_distinct

Measure = Callable[[StructField], Column]


def describe_columns(df: DataFrame, **measures: Measure) -> DataFrame:
    """Return one row per column with its name, position, data type and the given aggregates.

    All aggregates are computed in a single pass. If none are given, no data is read.
    """
    column_stats = _build_column_stats(df.schema, measures).alias("columns")
    stats_df = (
        df.agg(column_stats)
        if measures
        else df.sparkSession.range(1).select(column_stats)
    )
    return stats_df.select(inline("columns"))


def missing_count(field: StructField) -> Column:
    """Return an aggregate expression that counts a column's null and NaN values."""
    return count_if(null_if_missing(field).isNull())


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count`` along with the table's ``n_rows`` and ``n_columns``."""
    return describe_columns(
        df,
        null_count=missing_count,
        n_rows=lambda _: count("*"),
        n_columns=lambda _: lit(len(df.columns)),
    )


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact ``value_count`` and approximate distinct count."""
    counts_df = estimate_distinct(
        df,
        keys=[],
        values={
            f"distinct {field.name}": null_if_missing(field) for field in df.schema
        },
        counts={f"filled {field.name}": null_if_missing(field) for field in df.schema},
    )
    measures = {
        "value_count": lambda field: column(f"filled {field.name}"),
        "approx_distinct": lambda field: column(f"distinct {field.name}"),
    }
    return counts_df.select(inline(_build_column_stats(df.schema, measures)))


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each table's ``row_count`` with its name in ``label_col``, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zeros = spark.range(1).select(
        explode(lit(list(tables))).alias(label_col), lit(0).alias("n")
    )
    ones = (
        df.select(lit(name).alias(label_col), lit(1).alias("n"))
        for name, df in tables.items()
    )
    return (
        union_by_name([zeros, *ones])
        .groupBy(label_col)
        .agg(F.sum("n").alias("row_count"))
    )


def counts_and_id_sums(id_tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the ``row_count`` and exact ``id_sum`` of each single-column id table (0 if empty).

    Together they form a cheap checksum for comparing results between runs.
    """
    checksum_dfs = (
        df.toDF("id").agg(
            lit(name).alias(label_col),
            count("*").alias("row_count"),
            zeroifnull(F.sum(col("id").cast("decimal(38,0)"))).alias("id_sum"),
        )
        for name, df in id_tables.items()
    )
    return union_by_name(checksum_dfs)


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``. Each task emits only its local top ``n``."""
    return df.orderBy(*map(column, order_by)).limit(n)


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, sorted in ascending order."""
    tail_df = df.orderBy(*(column(name).desc() for name in order_by)).limit(n)
    return tail_df.orderBy(*map(column, order_by))


def _build_column_stats(schema: StructType, measures: Mapping[str, Measure]) -> Column:
    return array(
        *(
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(field.dataType.simpleString()).alias("data_type"),
                *(measure(field).alias(name) for name, measure in measures.items()),
            )
            for position, field in enumerate(schema, start=1)
        )
    )
