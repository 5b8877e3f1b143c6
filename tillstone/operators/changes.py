"""Set-based updates, deduplication and change detection for computing a table's next state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillstone.functions.columns import all_of, column, quoted
from tillstone.operators.cleaning import require_columns


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE``; the condition and assignments use the row's original values."""
    require_columns(df.columns, assignments)
    return df.withColumns(
        {
            name: when(condition, value).otherwise(column(name))
            for name, value in assignments.items()
        }
    )


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Uses an aggregate instead of a window so that hot keys are reduced before
    the shuffle.
    """
    tiebreakers = [name for name in df.columns if name != key and name not in order_by]
    max_row = F.max(struct(*map(column, [*order_by, *tiebreakers])))
    latest = df.groupBy(key).agg(max_row.alias("_row")).select(key, "_row.*")
    return latest.select(*map(column, df.columns))


def rows_not_in(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that match no existing row, using null-safe equality."""
    join_condition = all_of(
        col(f"offered.{quoted(name)}").eqNullSafe(col(f"held.{quoted(name)}"))
        for name in incoming.columns
    )
    return incoming.alias("offered").join(
        existing.alias("held"), join_condition, "anti"
    )


def filter_to_value_range(
    existing: DataFrame, incoming: DataFrame, column_name: str
) -> DataFrame:
    """Return existing rows where the column is null or within the range of incoming values.

    The bounds are applied as literals to allow file skipping. If the table was appended roughly
    in this column's order, a small batch is compared with recent files instead of the full history.
    """
    value = column(column_name)
    bounds = incoming.agg(
        F.min(value).cast("string"), F.max(value).cast("string")
    ).first()
    lower, upper = (
        lit(bound).cast(incoming.schema[column_name].dataType) for bound in bounds
    )
    return existing.filter(value.isNull() | value.between(lower, upper))
