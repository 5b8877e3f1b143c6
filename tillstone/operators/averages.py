"""Compare row values against an exact table-wide mean."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillstone.functions.money import compare_to_mean, rounded_mean


@dataclass(frozen=True)
class Mean:
    """A table-wide sum and count as a scalar subquery, usable in expressions on any table."""

    parts: Column

    @classmethod
    def of(cls, df: DataFrame, amount: Column) -> Mean:
        """Return the mean of a decimal column, ignoring nulls."""
        return cls.from_aggregates(df, F.sum(amount), F.count(amount))

    @classmethod
    def from_aggregates(cls, df: DataFrame, total: Column, count: Column) -> Mean:
        """Build the mean of a pre-aggregated table from sum and count expressions."""
        return cls(df.agg(struct(total.alias("total"), count.alias("count"))).scalar())

    def is_below(self, amount: Column) -> Column:
        """Return whether the unrounded mean is strictly below ``amount``; null if either is null."""
        return compare_to_mean(amount, self.parts["total"], self.parts["count"]) > 0

    def shown(self) -> Column:
        """Return the mean as a double rounded to two decimal places."""
        return rounded_mean(self.parts["total"], self.parts["count"]).cast("double")
