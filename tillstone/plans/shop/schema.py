"""Schemas and constraints for the four shop tables and their logs of incoming rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.constraints import ColumnSpec, TableSpec
from tillstone.sources.database import Database, Snapshot
from tillstone.sources.tables import table_path

Tables = Mapping[str, DataFrame]

DELIVERED = "Delivered"
CANCELLED = "Cancelled"

CUSTOMERS = TableSpec(
    "customers",
    (
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("first_name", "string", max_length=50),
        ColumnSpec("last_name", "string", max_length=50),
        ColumnSpec("email", "string", max_length=100, unique_by="lower(email)"),
        ColumnSpec("city", "string", max_length=50),
        ColumnSpec("state", "string", max_length=50),
        ColumnSpec("join_date", "date"),
        ColumnSpec("is_premium", "boolean", required=False, default="false"),
    ),
)
PRODUCTS = TableSpec(
    "products",
    (
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("product_name", "string", max_length=100),
        ColumnSpec("category", "string", max_length=50),
        ColumnSpec("brand", "string", max_length=50),
        ColumnSpec("unit_price", "decimal(10,2)", check="unit_price > 0"),
        ColumnSpec("stock_qty", "int", default="0", check="stock_qty >= 0"),
    ),
)
ORDERS = TableSpec(
    "orders",
    (
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("customer_id", "bigint", parent="customers"),
        # Default to the received date instead of the current date so reruns are deterministic.
        ColumnSpec("order_date", "date", default="CAST(received_at AS date)"),
        ColumnSpec(
            "status",
            "string",
            max_length=20,
            default="'Pending'",
            check="status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')",
        ),
        ColumnSpec("total_amount", "decimal(12,2)", check="total_amount >= 0"),
    ),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    (
        ColumnSpec("item_id", "bigint"),
        ColumnSpec("order_id", "bigint", parent="orders"),
        ColumnSpec("product_id", "bigint", parent="products"),
        ColumnSpec("quantity", "int", check="quantity > 0"),
        ColumnSpec("unit_price", "decimal(10,2)", check="unit_price > 0"),
        ColumnSpec(
            "discount_pct",
            "decimal(5,2)",
            required=False,
            default="0",
            check="discount_pct BETWEEN 0 AND 100",
        ),
    ),
)

SPECS = {spec.name: spec for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}

# Writes are sorted by these columns to enable data skipping on lookups. The id comes last to
# spread skewed values across tasks and files.
SORT_ORDERS = {
    CUSTOMERS.name: ("state", "city", "customer_id"),
    PRODUCTS.name: ("category", "product_id"),
    ORDERS.name: ("status", "order_date", "order_id"),
}


def declare_tables(
    database: Database,
    names: Iterable[str] = SPECS,
    existing_paths: Mapping[str, str] | None = None,
) -> Snapshot:
    """Create the named shop tables, with their sort orders, if they do not already exist."""
    schemas = {name: SPECS[name].schema for name in names}
    sort_orders = {
        name: sort_cols for name, sort_cols in SORT_ORDERS.items() if name in schemas
    }
    return database.create_tables(schemas, existing_paths, sort_orders)


def read_parent_tables(snapshot: Snapshot, spec: TableSpec) -> dict[str, DataFrame]:
    """Read the parent tables referenced by a table's foreign keys."""
    return {key.parent: snapshot.table(key.parent) for key in spec.foreign_keys}


def stored_path(data_dir: str, name: str) -> str:
    """Return the path to a table's stored rows under ``data_dir``."""
    return table_path(data_dir, f"shop_{name}")


def log_path(data_dir: str, name: str) -> str:
    """Return the path to a table's incoming rows under ``data_dir``."""
    return table_path(data_dir, f"incoming_{name}")


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's stored rows from ``data_dir``."""
    return spark.read.schema(SPECS[name].ddl).parquet(stored_path(data_dir, name))


def read_incoming_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's incoming rows from ``data_dir``."""
    return spark.read.schema(SPECS[name].log_ddl).parquet(log_path(data_dir, name))


def attach_stored_tables(
    database: Database, data_dir: str, names: Iterable[str] = SPECS
) -> Database:
    """Register the stored tables in ``data_dir`` without copying or modifying their files."""
    paths = {name: stored_path(data_dir, name) for name in names}
    declare_tables(database, paths, paths)
    return database
