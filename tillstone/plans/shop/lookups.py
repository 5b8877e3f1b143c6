"""Lookups by location, category, status and date on live tables and read-optimized copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillstone.operators.combining import union_by_name
from tillstone.operators.profiling import counts_and_id_sums
from tillstone.plans.shop import reports
from tillstone.plans.shop.schema import CUSTOMERS, ORDERS, PRODUCTS, Tables
from tillstone.session import run_concurrently
from tillstone.sources.database import Snapshot
from tillstone.sources.layout import Layout

LAYOUTS = {
    CUSTOMERS.name: Layout(CUSTOMERS.ddl, "customer_id", ("state", "city")),
    PRODUCTS.name: Layout(PRODUCTS.ddl, "product_id", ("category",)),
    ORDERS.name: Layout(ORDERS.ddl, "order_id", ("status",), date_column="order_date"),
}


def run_live_lookups(
    snapshot: Snapshot,
    city: str | None,
    params: reports.ReportParameters = reports.USUAL,
) -> DataFrame:
    """Run six lookups on the live tables and return the row count and id sum of each.

    Every write to these tables is sorted by the lookup columns, so data skipping stays effective
    after a load, an append or a compaction.
    """
    customers, products, orders = map(snapshot.table, LAYOUTS)
    results = {
        "city_customers": reports.city_customers(customers, city),
        "shop_state_cohort": reports.state_cohort(customers, params.state, params.year),
        "shop_costly_products": reports.products_above_price(
            products, params.category, params.price_above
        ),
        "shop_delivered_orders": reports.orders_in_status(orders, params.status),
        "shop_live_orders": reports.non_cancelled_orders(
            orders, params.start, params.end
        ),
        "shop_orders_since": reports.orders_since(orders, params.start),
    }
    ids = {name: df.select(df.columns[0]) for name, df in results.items()}
    return counts_and_id_sums(ids, "lookup")


def write_lookup_tables(
    spark: SparkSession, tables: Tables, output_dir: str
) -> DataFrame:
    """Write each table to ``output_dir/<name>``; return the written row count per lookup value.

    Read the tables with ``LAYOUTS[name].read`` to get partition pruning and row group filtering.
    """

    def write_table(name: str) -> DataFrame:
        layout = LAYOUTS[name]
        path = f"{output_dir}/{name}"
        layout.write(tables[name], path)
        values = layout.read(spark, path).select(
            lit(name).alias("table_name"),
            *(col(column).cast("string") for column in layout.lookup_columns),
        )
        return values.unpivot(
            "table_name", layout.lookup_columns, "column_name", "lookup_value"
        )

    written = union_by_name(run_concurrently(spark, write_table, tables))
    return written.groupBy(written.columns).agg(count("*").alias("row_count"))
