"""Streaming aggregation of customer totals from the sales extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillstone.functions.money import to_decimal, shown
from tillstone.plans.store.extract import project
from tillstone.plans.store.sales import known_sales
from tillstone.sources.database import Database
from tillstone.streaming.current import CurrentTable, Upkeep
from tillstone.streaming.runtime import deduplicate_stream, recorded_key_bytes

CUSTOMER_TOTALS = CurrentTable("customer_totals", ("customer_id",))


def track_customer_totals(
    sales_stream: DataFrame,
    database: Database,
    every: str | None = None,
    upkeep: Upkeep = Upkeep(),
) -> StreamingQuery:
    """Maintain each customer's line count, total sales and highest sale in ``customer_totals``.

    Order lines are deduplicated, so each is counted once regardless of how late it or its duplicates arrive.
    """
    order_lines = project(sales_stream, "orders").dropna(subset="customer_id")
    key_bytes = recorded_key_bytes(database, CUSTOMER_TOTALS.changes)
    totals = (
        deduplicate_stream(
            order_lines, keep=["customer_id", "sales"], key_bytes=key_bytes
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("line_count"),
            shown(F.sum(to_decimal(col("sales")))).alias("total_sales"),
            F.max(known_sales()).alias("highest_sale"),
        )
    )
    return CUSTOMER_TOTALS.follow(totals, database, every, upkeep)
