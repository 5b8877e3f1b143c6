"""Helpers for referencing, combining and hashing columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so it can contain spaces, dots or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return col(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; evaluates to true if there are none."""
    return reduce(and_, conditions, lit(True))


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push a filter on a generator's output below that generator.
    """
    return explode(array(expr))


def is_floating(field: StructField) -> bool:
    """Return whether the field is floating-point, and so can hold NaN and negative zero."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Return a SHA-256 hash of the fields that matches for rows ``distinct`` treats as equal.

    The 32-byte hash replaces a wide row in a shuffle or in streaming state.
    """
    # Adding zero normalizes -0.0 to 0.0, since Spark treats them as equal.
    values = [
        (column(field.name) + 0.0 if is_floating(field) else column(field.name)).alias(
            str(index)
        )
        for index, field in enumerate(fields)
    ]
    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
    return unhex(sha2(to_json(struct(*values), json_options), 256))


def row_salt(column_names: Iterable[str]) -> Column:
    """Return a retry-safe salt that spreads rows, including duplicates, across partitions.

    Unlike ``rand()``, it does not depend on row order within a task, so a task recomputed after
    executor loss sends each row to the same shuffle partition.
    """
    return F.hash(*map(column, column_names)).cast("bigint") + spark_partition_id()


def assign_tier(
    value: Column, low: float, high: float, labels: Sequence[str]
) -> Column:
    """Label a value as below, within or above the inclusive range ``[low, high]``."""
    low_label, mid_label, high_label = labels
    return (
        when(value < low, low_label)
        .when(value <= high, mid_label)
        .otherwise(high_label)
    )
