"""Approximate aggregations that avoid a full sort or an exact distinct count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from tillstone.functions.money import shown
from tillstone.operators.ranking import approximate_rank
from tillstone.operators.sketches import estimate_distinct
from tillstone.plans.store.sales import Sales

# A percentile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5000


def estimate_customer_rank(sales: Sales) -> DataFrame:
    """Return each account's exact total, and its rank to within about 0.3% of the account count."""
    totals = sales.accounts(keep=True).select("customer_id", "total").dropna()
    ranked = approximate_rank(totals, "total", "approx_rank")
    return ranked.select(
        "customer_id", shown(col("total")).alias("total_sales"), "approx_rank"
    )


def estimate_sales_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate yearly percentiles of finite line sales, for use as outlier-robust thresholds."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("sales", probabilities, _QUANTILE_ACCURACY)
    by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        lines.filter(F.abs("sales") < float("inf"))
        .groupBy(_order_year())
        .agg(count("*").alias("line_count"), quantiles.alias("quantiles"))
        .select(
            "order_year",
            "line_count",
            explode(by_percentile).alias("pct", "approx_sales"),
        )
        .select("order_year", "pct", "line_count", "approx_sales")
    )


def estimate_distinct_buyers(extract: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per region and year. Input may contain duplicates."""
    return estimate_distinct(
        extract.select("region", _order_year(), "customer_id", "order_id"),
        keys=["region", "order_year"],
        values={
            "approx_customers": col("customer_id"),
            "approx_orders": col("order_id"),
        },
        counts={"raw_rows": lit(1)},
    )


def _order_year() -> Column:
    return year("order_date").alias("order_year")
