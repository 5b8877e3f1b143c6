"""Sales mart that denormalizes the four shop tables into one, for analysis without joins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc, zeroifnull

from tillstone.functions.money import round_to_cents
from tillstone.operators.joins import lookup
from tillstone.plans.shop.schema import SPECS
from tillstone.sources.database import Database
from tillstone.sources.tables import overwrite

_ORDER_COLUMNS = ("customer_id", "order_date", "status")
_CUSTOMER_COLUMNS = ("city", "state")
_PRODUCT_COLUMNS = ("product_name", "category", "brand")


def denormalize_sales(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Left join each item to its order, customer and product, with nulls where unmatched.

    ``gross`` is quantity times unit price; ``net`` applies the item's discount and rounds to
    cents. Customers are joined to orders first because there are fewer orders than items.
    """
    locations = customers.select("customer_id", *_CUSTOMER_COLUMNS)
    enriched_orders = lookup(
        orders.select("order_id", *_ORDER_COLUMNS), locations, "customer_id", "left"
    )
    enriched_items = lookup(
        items, products.select("product_id", *_PRODUCT_COLUMNS), "product_id", "left"
    )
    gross = col("quantity") * col("unit_price")
    net = round_to_cents(gross * (100 - zeroifnull("discount_pct")) * Decimal("0.01"))
    return lookup(
        enriched_items, enriched_orders, "order_id", "left", sample_from=items
    ).select(
        *items.columns,
        *_ORDER_COLUMNS,
        *_CUSTOMER_COLUMNS,
        *_PRODUCT_COLUMNS,
        gross.alias("gross"),
        net.alias("net"),
    )


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Aggregate sales by month, state, category and status, keeping groups with null keys."""
    month = trunc("order_date", "month").alias("order_month")
    return sales.groupBy(month, "state", "category", "status").agg(
        count("*").alias("item_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("gross").cast("decimal(38,2)").alias("gross_amount"),
        F.sum("net").cast("decimal(38,2)").alias("net_amount"),
    )


def write_sales_mart(database: Database, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir/sales`` and ``output_dir/monthly_summary`` from a single snapshot.

    Returns the summary.
    """
    snapshot = database.snapshot()
    sales = overwrite(
        denormalize_sales(*map(snapshot.table, SPECS)), f"{output_dir}/sales"
    )
    return overwrite(monthly_summary(sales), f"{output_dir}/monthly_summary")
