"""Run each streaming job over all available input in a data directory and return its result.

The data directory is never modified: each run writes to a new path under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.catalog.listings import LISTING_SCHEMA
from tillstone.plans.shop.queries import create_scratch_database
from tillstone.plans.shop.schema import SPECS, log_path
from tillstone.plans.store.extract import EXTRACT_SCHEMA
from tillstone.sources.database import Database
from tillstone.sources.scratch import new_scratch_path
from tillstone.sources.tables import table_path
from tillstone.streaming import catalog, shop, store
from tillstone.streaming.runtime import read_file_stream


def _read_log_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file_stream(spark, log_path(data_dir, name), SPECS[name].log_ddl)


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated listings."""
    stream_df = read_file_stream(
        spark, table_path(data_dir, "catalog_raw"), LISTING_SCHEMA
    )
    output_dir = new_scratch_path(spark, "catalog")
    catalog.clean_listings(stream_df, output_dir).awaitTermination()
    return spark.read.schema(catalog.cleaned_stream(stream_df).schema).parquet(
        f"{output_dir}/listings"
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's line count, total sales and highest sale."""
    stream_df = read_file_stream(
        spark, table_path(data_dir, "store_raw"), EXTRACT_SCHEMA
    )
    database = Database(spark, new_scratch_path(spark, "store"))
    store.track_customer_totals(stream_df, database).awaitTermination()
    return store.CUSTOMER_TOTALS.read(database)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total value of well-formed orders by received date and status."""
    database = Database(spark, new_scratch_path(spark, "shop"))
    shop.track_daily_status(
        _read_log_stream(spark, data_dir, "orders"), database
    ).awaitTermination()
    return shop.DAILY_STATUS.read(database)


def order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each incoming order."""
    database = create_scratch_database(spark, data_dir, ["customers", "orders"])
    shop.ingest_orders(
        _read_log_stream(spark, data_dir, "orders"), database
    ).awaitTermination()
    return database.table(shop.INTAKE_VERDICTS)


def order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming order to its items from the same batch, received within 24 hours of it."""
    database = create_scratch_database(spark, data_dir, ["products"])
    orders_df = _read_log_stream(spark, data_dir, "orders")
    items_df = _read_log_stream(spark, data_dir, "order_items")
    shop.match_items(orders_df, items_df, database).awaitTermination()
    return database.table(shop.ORDER_ITEM_PAIRS)
