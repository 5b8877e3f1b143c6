"""Entry points that run the shop jobs on a data directory with default parameters.

The directory holds each table's stored rows as ``shop_<table>`` and its log as
``incoming_<table>``. It is read-only: jobs write to a new path under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by

from tillstone.operators.combining import union_by_name
from tillstone.operators.constraints import (
    ENTRY_NO,
    apply_defaults,
    cast_to_table_schema,
)
from tillstone.plans.shop import (
    checks,
    loading,
    lookups,
    mart,
    products,
    reports,
    transactions,
)
from tillstone.plans.shop.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SPECS,
    Tables,
    attach_stored_tables,
    read_incoming_table,
    read_stored,
)
from tillstone.sources.database import Database
from tillstone.sources.scratch import materialize, new_scratch_path, unique_name

_RUN_ID = "incoming"
_CELL_KEY = ("table_name", ENTRY_NO, "column_name", "row_key")


def create_scratch_database(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = SPECS
) -> Database:
    """Create a scratch database initialized from the stored tables in ``data_dir``."""
    return attach_stored_tables(
        Database(spark, new_scratch_path(spark, "shop")), data_dir, table_names
    )


def _new_namespace(spark: SparkSession) -> Database:
    return Database.named(spark, unique_name("shop"), new_scratch_path(spark, "shop"))


def _read_stored_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = SPECS
) -> Tables:
    return {name: read_stored(spark, data_dir, name) for name in table_names}


def _read_logs(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = SPECS
) -> Tables:
    return {name: read_incoming_table(spark, data_dir, name) for name in table_names}


# Reports


def all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full customer table by its namespace-qualified name."""
    database = attach_stored_tables(_new_namespace(spark), data_dir, ["customers"])
    return spark.table(f"{database.namespace}.customers")


def customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and city of every customer."""
    return reports.customer_names(read_stored(spark, data_dir, "customers"))


def joined_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who joined in 2024."""
    return reports.joined_in_year(read_stored(spark, data_dir, "customers"))


def state_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in Maharashtra who joined in 2024."""
    return reports.state_cohort(read_stored(spark, data_dir, "customers"))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product categories."""
    return reports.distinct_categories(read_stored(spark, data_dir, "products"))


def costly_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Electronics products priced above 2000."""
    return reports.products_above_price(read_stored(spark, data_dir, "products"))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as Budget, Mid-Range (1000 to 3000) or Premium."""
    return reports.price_tiers(read_stored(spark, data_dir, "products"))


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per category."""
    return reports.average_price(read_stored(spark, data_dir, "products"))


def costly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with an average price above 2000."""
    stored = read_stored(spark, data_dir, "products")
    return reports.average_price(stored, above=reports.USUAL.price_above)


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum price per category."""
    return reports.price_range(read_stored(spark, data_dir, "products"))


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders."""
    return reports.orders_in_status(read_stored(spark, data_dir, "orders"))


def orders_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed since 10 August 2024."""
    return reports.orders_since(read_stored(spark, data_dir, "orders"))


def live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled orders placed from 10 to 25 August 2024."""
    return reports.non_cancelled_orders(read_stored(spark, data_dir, "orders"))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of orders."""
    return reports.order_count(read_stored(spark, data_dir, "orders"))


def delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue from delivered orders."""
    return reports.revenue(read_stored(spark, data_dir, "orders"))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per status, highest revenue first."""
    return reports.status_summary(read_stored(spark, data_dir, "orders"))


def delivery_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders and all other orders."""
    return reports.delivery_counts(read_stored(spark, data_dir, "orders"))


def order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's name."""
    return reports.order_customers(
        **_read_stored_tables(spark, data_dir, ["orders", "customers"])
    )


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with their orders, if any."""
    return reports.customer_orders(
        **_read_stored_tables(spark, data_dir, ["customers", "orders"])
    )


def item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item with its product name."""
    stored = _read_stored_tables(spark, data_dir, ["orders", "order_items", "products"])
    return reports.item_details(*stored.values())


def incoming_order_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incoming order with its customer's name, if known."""
    customers = read_stored(spark, data_dir, "customers")
    return reports.incoming_order_names(
        read_incoming_table(spark, data_dir, "orders"), customers
    )


def customer_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of stored customers and incoming orders."""
    customers = read_stored(spark, data_dir, "customers")
    return reports.customer_order_match(
        customers, read_incoming_table(spark, data_dir, "orders")
    )


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all twenty reports; return the row count of each."""
    return reports.run_reports(
        create_scratch_database(spark, data_dir), new_scratch_path(spark, "reports")
    )


def lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write read-optimized copies of the tables; return row counts per lookup value."""
    stored = _read_stored_tables(spark, data_dir, lookups.LAYOUTS)
    return lookups.write_lookup_tables(
        spark, stored, new_scratch_path(spark, "lookups")
    )


def live_table_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six lookups on the live tables after each stage: load, append and compaction.

    The city lookup uses the city of the customer with the lowest id.
    """
    database = Database(spark, new_scratch_path(spark, "shop"))
    stored = _read_stored_tables(spark, data_dir, lookups.LAYOUTS)
    city = stored["customers"].agg(min_by("city", "customer_id")).first()[0]

    def run_lookups(stage: str) -> DataFrame:
        results = lookups.run_live_lookups(database.snapshot(), city)
        return materialize(results.select(lit(stage).alias("stage"), "*"))

    loading.load_stored(database, stored)
    after_load = run_lookups("loaded")
    loading.load_incoming(database, _read_logs(spark, data_dir, stored), _RUN_ID)
    after_append = run_lookups("appended")
    for name in stored:
        database.compact(name)
    database.reclaim()
    return union_by_name([after_load, after_append, run_lookups("compacted")])


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales mart; return its summary by month, state, category and status."""
    return mart.write_sales_mart(
        create_scratch_database(spark, data_dir), new_scratch_path(spark, "mart")
    )


# Data quality checks


def orders_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to every incoming order and cast it to the table schema."""
    orders = apply_defaults(read_incoming_table(spark, data_dir, "orders"), ORDERS)
    return cast_to_table_schema(orders, ORDERS, keep=[ENTRY_NO])


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required values that are missing from incoming rows."""
    return checks.find_invalid_values(_read_logs(spark, data_dir), ["required"]).select(
        *_CELL_KEY
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming values that are too long, overflow their type or are invalid dates."""
    return checks.find_invalid_values(_read_logs(spark, data_dir), ["type"]).select(
        *_CELL_KEY
    )


def check_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming values that violate a sign, range or allowed-values constraint."""
    logs = _read_logs(spark, data_dir, ["products", "orders", "order_items"])
    return checks.find_invalid_values(logs, ["value"]).select(*_CELL_KEY)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows whose primary key is null, already stored or duplicated."""
    violations = checks.find_primary_key_violations(
        _read_logs(spark, data_dir), _read_stored_tables(spark, data_dir)
    )
    return violations.select("table_name", ENTRY_NO, "row_key", "problem", "copies")


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming customers whose email is already stored or duplicated in the log."""
    customers = read_stored(spark, data_dir, "customers")
    return checks.find_duplicate_emails(
        read_incoming_table(spark, data_dir, "customers"), customers
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming orders and items that reference a missing customer, order or product."""
    parents = _read_stored_tables(spark, data_dir, ["customers", "products", "orders"])
    return checks.find_foreign_key_violations(
        _read_logs(spark, data_dir), parents
    ).select(*_CELL_KEY, "missing_id")


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the violation report; return failing row counts per table and rule kind."""
    output_dir = new_scratch_path(spark, "violations")
    return checks.audit(
        _read_logs(spark, data_dir), _read_stored_tables(spark, data_dir), output_dir
    )


def check_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constraint violations within the stored tables."""
    return checks.find_stored_violations(_read_stored_tables(spark, data_dir))


def transaction_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order transaction would commit on its own."""
    logs = _read_logs(spark, data_dir, ["orders", "order_items"])
    return transactions.precheck_transactions(
        create_scratch_database(spark, data_dir).snapshot(), *logs.values()
    )


# Write jobs


def database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the database; return a verdict per incoming row."""
    stored = _read_stored_tables(spark, data_dir)
    logs = _read_logs(spark, data_dir)
    return loading.load_database(_new_namespace(spark), stored, logs, _RUN_ID)


def append_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches of new customers; return a verdict per batch."""
    database = create_scratch_database(spark, data_dir, ["customers"])
    log = read_incoming_table(spark, data_dir, "customers")
    return loading.append_batches(database, CUSTOMERS, log, _RUN_ID)


def append_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches of new products; return the updated product table."""
    database = create_scratch_database(spark, data_dir, ["products"])
    loading.append_batches(
        database, PRODUCTS, read_incoming_table(spark, data_dir, "products"), _RUN_ID
    )
    return database.table("products")


def append_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches of new orders; return a verdict per batch."""
    database = create_scratch_database(spark, data_dir, ["customers", "orders"])
    return loading.append_batches(
        database, ORDERS, read_incoming_table(spark, data_dir, "orders"), _RUN_ID
    )


def append_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches of new items for stored orders; return a verdict per batch."""
    database = create_scratch_database(
        spark, data_dir, ["products", "orders", "order_items"]
    )
    log = read_incoming_table(spark, data_dir, "order_items")
    return loading.append_batches(database, ORDER_ITEMS, log, _RUN_ID)


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order transactions sequentially; return the outcome of each."""
    database = create_scratch_database(spark, data_dir)
    logs = _read_logs(spark, data_dir, ["orders", "order_items"])
    return transactions.place_orders(database, *logs.values(), _RUN_ID).drop(
        "reason", "detail"
    )


def rollback_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order transactions sequentially; count rollbacks and their rows per reason."""
    logs = _read_logs(spark, data_dir, ["orders", "order_items"]).values()
    outcomes = transactions.place_orders(
        create_scratch_database(spark, data_dir), *logs, _RUN_ID
    )
    return transactions.count_rollbacks(outcomes, *logs)


def reduce_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduct incoming item quantities from stock; return each product's stock before and after."""
    database = create_scratch_database(spark, data_dir, ["products"])
    return products.reduce_stock(
        database, read_incoming_table(spark, data_dir, "order_items"), _RUN_ID
    )


def take_one_of_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduct one unit from each in-stock Electronics product; return the updated product table."""
    stock = col("stock_qty")
    is_available = (col("category") == reports.USUAL.category) & (stock > 0)
    database = create_scratch_database(spark, data_dir, ["products"])
    return products.update_products(
        database, is_available, {"stock_qty": stock - 1}, _RUN_ID
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed; return the updated product table with a ``merge_action`` per row."""
    database = create_scratch_database(spark, data_dir, ["products"])
    return products.upsert_products(
        database, read_incoming_table(spark, data_dir, "products"), _RUN_ID
    )
