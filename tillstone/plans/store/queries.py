"""Entry points that run the sales jobs with default parameters on the ``store_raw`` table.

The data directory is never modified: jobs write to a new path under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstone.plans.store import (
    behaviour,
    estimates,
    extract,
    history,
    identity,
    loading,
    reports,
)
from tillstone.plans.store.sales import Sales
from tillstone.sources.database import Database
from tillstone.sources.scratch import new_scratch_path, unique_name
from tillstone.sources.tables import read_table

SECOND_DELIVERY_FROM = "2024-07-01 00:00:00"


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_raw")


def _read_sales(spark: SparkSession, data_dir: str) -> Sales:
    return Sales.from_extract(_read_raw(spark, data_dir))


def _split_deliveries(raw: DataFrame, split_at: str) -> tuple[DataFrame, DataFrame]:
    loaded_at = col(extract.LOADED_AT)
    cutoff = lit(split_at).cast("timestamp_ntz")
    return raw.filter(loaded_at < cutoff), raw.filter(
        (loaded_at >= cutoff) | loaded_at.isNull()
    )


# Tables


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten rows of the extract."""
    return extract.preview(_read_raw(spark, data_dir))


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer and address rows."""
    return extract.split(_read_raw(spark, data_dir), "customers")


def split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order lines."""
    return extract.split(_read_raw(spark, data_dir), "orders")


def split_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product rows."""
    return extract.split(_read_raw(spark, data_dir), "products")


def fan_out_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate join keys and the extra rows a direct join would add."""
    return extract.audit_join_fan_out(_read_raw(spark, data_dir))


def corrected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order lines with multiple versions and the sales their superseded versions add."""
    return extract.find_corrected_lines(_read_raw(spark, data_dir))


def split_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tables into a new namespace and return their row and key counts."""
    database = Database.named(
        spark, unique_name("store"), new_scratch_path(spark, "store")
    )
    return loading.table_sizes(
        loading.load_extract(database, _read_raw(spark, data_dir))
    )


def incremental_load(
    spark: SparkSession, data_dir: str, split_at: str = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Load the first batch, append the second, and return the append's per-table load counts."""
    first_batch, second_batch = _split_deliveries(_read_raw(spark, data_dir), split_at)
    database = Database(spark, new_scratch_path(spark, "store"))
    loading.load_extract(database, first_batch)
    return loading.append_delivery(database, second_batch)


def current_customers(
    spark: SparkSession, data_dir: str, split_at: str = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Upsert two batches in order and return the current name and address per customer id."""
    first_batch, second_batch = _split_deliveries(_read_raw(spark, data_dir), split_at)
    database = Database(spark, new_scratch_path(spark, "store"))
    loading.merge_current_customers(database, first_batch)
    return loading.merge_current_customers(database, second_batch)


def customer_history(
    spark: SparkSession, data_dir: str, split_at: str = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Merge two batches in order and return the SCD Type 2 customer history."""
    first_batch, second_batch = _split_deliveries(_read_raw(spark, data_dir), split_at)
    database = Database(spark, new_scratch_path(spark, "store"))
    history.merge_history(database, first_batch)
    return history.merge_history(database, second_batch)


# Reports


def lines_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with above-average sales."""
    return reports.lines_above_average(_read_sales(spark, data_dir))


def highest_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's highest-value order line, including ties."""
    return reports.highest_line(_read_sales(spark, data_dir))


def line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's order lines by descending sales."""
    return reports.line_numbers(_read_sales(spark, data_dir))


def highest_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's maximum order line value."""
    return reports.highest_order_value(_read_sales(spark, data_dir))


def largest_order_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's largest order by total sales, including ties."""
    return reports.largest_whole_order(_read_sales(spark, data_dir))


def single_line_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with exactly one order line."""
    return reports.single_line_customers(_read_sales(spark, data_dir))


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with exactly one order."""
    return reports.single_order_customers(_read_sales(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer."""
    return reports.customer_totals(_read_sales(spark, data_dir))


def above_line_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total exceeds the mean sales per order line."""
    return reports.above_line_average(_read_sales(spark, data_dir))


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total exceeds the mean sales per account."""
    return reports.above_average_customers(_read_sales(spark, data_dir))


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total sales."""
    return reports.customer_rank(_read_sales(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer names in rank order."""
    return reports.leaderboard(_read_sales(spark, data_dir))


def top_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the top three ranks."""
    return reports.top_ranked(_read_sales(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by total sales."""
    return reports.top_customers(_read_sales(spark, data_dir))


def bottom_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom five customers by total sales."""
    return reports.bottom_customers(_read_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products in the top three ranks of each category."""
    raw = _read_raw(spark, data_dir)
    return reports.top_products(extract.split(raw, "orders"), raw)


def customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer insights report."""
    return reports.write_customer_insights(
        _read_raw(spark, data_dir), new_scratch_path(spark, "insights")
    )


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract, write all thirteen reports and return their row counts."""
    return reports.run_reports(
        _read_raw(spark, data_dir), new_scratch_path(spark, "store")
    )


# Estimates and models


def approximate_customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's rank by total sales."""
    return estimates.estimate_customer_rank(_read_sales(spark, data_dir))


def approximate_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of order line sales per year."""
    return estimates.estimate_sales_quantiles(split_orders(spark, data_dir))


def approximate_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per region and year."""
    return estimates.estimate_distinct_buyers(_read_raw(spark, data_dir))


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer id to a person id."""
    return identity.resolve_identities(_read_raw(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four clusters by purchase behaviour."""
    return behaviour.cluster_customers(split_orders(spark, data_dir))


def repeat_buyer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again in the second half of 2024."""
    return behaviour.score_repeat_buyers(_read_raw(spark, data_dir))
