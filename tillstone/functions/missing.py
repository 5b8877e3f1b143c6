"""Missing-value handling. NaN counts as missing, since Spark sorts it above every number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, when
from pyspark.sql.types import StructField

from tillstone.functions.columns import column, is_floating

FillValue = str | int | float


def null_if_missing(field: StructField) -> Column:
    """Return the column with NaN replaced by null."""
    value = column(field.name)
    return when(~isnan(value), value) if is_floating(field) else value


def fill_if_missing(field: StructField, fill_value: FillValue | None) -> Column:
    """Replace null and NaN with ``fill_value``. A string fill value casts the column to string."""
    value = null_if_missing(field)
    if fill_value is None:
        return value
    if isinstance(fill_value, str):
        return coalesce(value.cast("string"), lit(fill_value))
    return coalesce(value, lit(fill_value).cast(field.dataType))
