"""Report queries on the shop tables. String comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tillstone.functions.columns import assign_tier
from tillstone.functions.dates import in_year
from tillstone.functions.money import compare_to_mean, rounded_mean
from tillstone.operators.joins import lookup
from tillstone.operators.profiling import row_counts
from tillstone.plans.shop.schema import CANCELLED, DELIVERED, SPECS
from tillstone.sources.database import Database
from tillstone.sources.tables import write_reports

# Price tier labels, in ascending price order.
PRICE_TIERS = ("Budget", "Mid-Range", "Premium")


@dataclass(frozen=True)
class ReportParameters:
    """Filter values and tier thresholds for the reports."""

    status: str = DELIVERED
    category: str = "Electronics"
    price_above: Decimal = Decimal(2000)
    state: str = "Maharashtra"
    year: int = 2024
    start: date = date(2024, 8, 10)
    end: date = date(2024, 8, 25)
    budget_below: Decimal = Decimal(1000)
    premium_above: Decimal = Decimal(3000)


USUAL = ReportParameters()


def customer_names(customers: DataFrame) -> DataFrame:
    """Return the name and city of every customer."""
    return customers.select("first_name", "last_name", "city")


def city_customers(customers: DataFrame, city: str | None) -> DataFrame:
    """Return the customers in the given city."""
    return customers.filter(col("city") == lit(city))


def joined_in_year(customers: DataFrame, year: int = USUAL.year) -> DataFrame:
    """Return the customers who joined in the given calendar year."""
    return customers.filter(in_year(col("join_date"), year))


def state_cohort(
    customers: DataFrame, state: str = USUAL.state, year: int = USUAL.year
) -> DataFrame:
    """Return the customers in ``state`` who joined in the given calendar year."""
    return joined_in_year(customers, year).filter(col("state") == state)


def distinct_categories(products: DataFrame) -> DataFrame:
    """Return the distinct product categories."""
    return products.select("category").distinct()


def products_above_price(
    products: DataFrame,
    category: str = USUAL.category,
    above: Decimal = USUAL.price_above,
) -> DataFrame:
    """Return the products in ``category`` priced strictly above the threshold."""
    return products.filter((col("category") == category) & (col("unit_price") > above))


def price_tiers(
    products: DataFrame,
    low: Decimal = USUAL.budget_below,
    high: Decimal = USUAL.premium_above,
) -> DataFrame:
    """Assign each product a price tier. The middle tier includes both ``low`` and ``high``."""
    price_tier = assign_tier(col("unit_price"), low, high, PRICE_TIERS)
    return products.select("product_name", "unit_price", price_tier.alias("price_tier"))


def average_price(products: DataFrame, above: Decimal | None = None) -> DataFrame:
    """Return the mean price per category.

    If ``above`` is set, keep only the categories whose unrounded mean exceeds it.
    """
    total, count = col("total"), col("products")
    category_totals = products.groupBy("category").agg(
        F.sum("unit_price").alias("total"), F.count("unit_price").alias("products")
    )
    if above is not None:
        category_totals = category_totals.filter(
            compare_to_mean(lit(above), total, count) < 0
        )
    mean = rounded_mean(total, count).cast("decimal(11,2)")
    return category_totals.select("category", mean.alias("average_price"))


def price_range(products: DataFrame) -> DataFrame:
    """Return the maximum and minimum price per category."""
    return products.groupBy("category").agg(
        F.max("unit_price").alias("most_expensive"),
        F.min("unit_price").alias("cheapest"),
    )


def orders_in_status(orders: DataFrame, status: str = USUAL.status) -> DataFrame:
    """Return the orders with the given status."""
    return orders.filter(col("status") == status)


def orders_since(orders: DataFrame, start: date = USUAL.start) -> DataFrame:
    """Return the orders placed on or after ``start``."""
    return orders.filter(col("order_date") >= start)


def non_cancelled_orders(
    orders: DataFrame, start: date = USUAL.start, end: date = USUAL.end
) -> DataFrame:
    """Return the non-cancelled orders placed between ``start`` and ``end``, inclusive."""
    return orders.filter(
        col("order_date").between(start, end) & (col("status") != CANCELLED)
    )


def order_count(orders: DataFrame) -> DataFrame:
    """Return the total number of orders."""
    return orders.agg(F.count("*").alias("total_orders"))


def revenue(orders: DataFrame, status: str = USUAL.status) -> DataFrame:
    """Return revenue for ``status`` from order totals, which may differ from line item totals."""
    return orders_in_status(orders, status).agg(
        F.sum("total_amount").alias("total_revenue")
    )


def order_totals(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Return the order count and revenue per group."""
    return orders.groupBy(*group_cols).agg(
        F.count("*").alias("total_orders"), F.sum("total_amount").alias("total_revenue")
    )


def status_summary(orders: DataFrame) -> DataFrame:
    """Return the order count and revenue per status, highest revenue first."""
    return order_totals(orders, "status").orderBy(desc("total_revenue"))


def delivery_counts(orders: DataFrame) -> DataFrame:
    """Return delivered and undelivered order counts in one row. Both are null for empty input."""
    is_delivered = col("status") == DELIVERED
    return orders.agg(
        F.sum(is_delivered.cast("int")).alias("delivered_orders"),
        F.sum((~is_delivered).cast("int")).alias("not_delivered_orders"),
    )


def order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders to customer names, dropping orders with no matching customer."""
    joined = _with_customer_names(
        orders, ["order_id", "order_date", "total_amount"], customers, "inner"
    )
    return joined.select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Join customers to their orders. A customer with no orders appears once, with nulls."""
    joined = _with_customer_names(
        orders, ["order_id", "order_date"], customers, "right"
    )
    return joined.select(
        "customer_id", "first_name", "last_name", "order_id", "order_date"
    )


def incoming_order_names(incoming_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join incoming orders to customer names."""
    joined = _with_customer_names(
        incoming_orders, ["entry_no", "order_id", "total_amount"], customers, "left"
    )
    return joined.select(
        "entry_no", "order_id", "customer_id", "total_amount", "first_name", "last_name"
    )


def customer_order_match(customers: DataFrame, incoming_orders: DataFrame) -> DataFrame:
    """Full outer join customers and incoming orders, with each row's source in ``found_in``."""
    orders = incoming_orders.select("customer_id", "entry_no", "order_id")
    known_customers = customers.select(
        "customer_id", "first_name", "last_name", lit(True).alias("known")
    )
    found_in = (
        when(col("known").isNull(), "orders")
        .when(col("entry_no").isNull(), "customers")
        .otherwise("both")
    )
    return lookup(orders, known_customers, "customer_id", "full").select(
        "customer_id",
        "first_name",
        "last_name",
        "entry_no",
        "order_id",
        found_in.alias("found_in"),
    )


def item_details(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the line items of existing orders with the product name and the price charged."""
    matched_items = lookup(items, orders.select("order_id"), "order_id", "semi")
    product_names = products.select("product_id", "product_name")
    return lookup(matched_items, product_names, "product_id", sample_from=items).select(
        "order_id", "product_name", "quantity", "unit_price", "discount_pct"
    )


def run_reports(
    database: Database, output_dir: str, params: ReportParameters = USUAL
) -> DataFrame:
    """Write all twenty reports from a single database snapshot and return their row counts."""
    snapshot = database.snapshot()
    customers, products, orders, items = map(snapshot.table, SPECS)
    reports = {
        "shop_all_customers": lambda: customers,
        "shop_customer_names": lambda: customer_names(customers),
        "shop_categories": lambda: distinct_categories(products),
        "shop_delivered_orders": lambda: orders_in_status(orders, params.status),
        "shop_costly_products": lambda: products_above_price(
            products, params.category, params.price_above
        ),
        "shop_state_cohort": lambda: state_cohort(customers, params.state, params.year),
        "shop_live_orders": lambda: non_cancelled_orders(
            orders, params.start, params.end
        ),
        "shop_orders_since": lambda: orders_since(orders, params.start),
        "shop_joined_in_year": lambda: joined_in_year(customers, params.year),
        "shop_price_tiers": lambda: price_tiers(
            products, params.budget_below, params.premium_above
        ),
        "shop_order_count": lambda: order_count(orders),
        "shop_delivered_revenue": lambda: revenue(orders, params.status),
        "shop_average_price": lambda: average_price(products),
        "shop_status_summary": lambda: status_summary(orders),
        "shop_price_range": lambda: price_range(products),
        "shop_costly_categories": lambda: average_price(products, params.price_above),
        "shop_delivery_split": lambda: delivery_counts(orders),
        "shop_order_customers": lambda: order_customers(orders, customers),
        "shop_customer_orders": lambda: customer_orders(customers, orders),
        "shop_item_details": lambda: item_details(orders, items, products),
    }
    return row_counts(write_reports(database.spark, reports, output_dir), "report")


def _with_customer_names(
    orders: DataFrame, columns: list[str], customers: DataFrame, how: str
) -> DataFrame:
    names = customers.select("customer_id", "first_name", "last_name")
    return lookup(orders.select("customer_id", *columns), names, "customer_id", how)
