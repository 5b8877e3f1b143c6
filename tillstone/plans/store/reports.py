"""Customer and sales reports.

Totals are compared and ranked as exact decimals and rounded only for display, unless a report
says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    lit,
    struct,
)

from tillstone.functions.money import to_decimal, shown, round_to_cents
from tillstone.operators.averages import Mean
from tillstone.operators.combining import union_by_name
from tillstone.operators.joins import lookup
from tillstone.operators.profiling import row_counts
from tillstone.operators.ranking import number_rows, rows_at_group_max, top_k_with_ties
from tillstone.plans.store.loading import load_extract
from tillstone.plans.store.sales import CUSTOMER, Sales, known_sales
from tillstone.sources.database import Database
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import overwrite, write_reports


def lines_above_average(sales: Sales) -> DataFrame:
    """Return order lines with above-average sales, adding the mean as ``avg_sales``."""
    amount = to_decimal(col("sales"))
    mean = sales.mean_line()
    return sales.lines.filter(mean.is_below(amount)).withColumn(
        "avg_sales", mean.shown()
    )


def highest_line(sales: Sales) -> DataFrame:
    """Return each customer's highest-value order line, including ties, sorted by customer id.

    Duplicates cannot change a maximum, so only the lines that match it are deduplicated.
    """
    if sales.named_lines is None:
        lines = sales.line_rows
        max_sales = lines.groupBy("customer_id").agg(
            F.max(known_sales()).alias("sales")
        )
        top_lines = lookup(
            lines, sales.with_names(max_sales), ["customer_id", "sales"]
        ).distinct()
    else:
        top_lines = sales.named_lines.highest
    highest_sale = col("sales").alias("highest_sale")
    return top_lines.orderBy(*CUSTOMER, "id").select(
        *CUSTOMER, "order_id", highest_sale
    )


def line_numbers(sales: Sales) -> DataFrame:
    """Number order lines by descending sales within each customer id, across all of its names."""
    tiebreakers = map(asc_nulls_last, ["id", "order_id", "customer_name"])
    sort_order = [desc_nulls_last("sales"), *tiebreakers]

    def number_lines(
        lines: DataFrame, sample_from: DataFrame | None = None
    ) -> DataFrame:
        numbered = number_rows(
            lines, ["customer_id"], sort_order, "order_rank", sample_from
        )
        return numbered.select(*CUSTOMER, "order_id", "sales", "order_rank")

    if sales.named_lines is None:
        return number_lines(sales.name_each(sales.line_sales()), sales.line_rows)
    large, small, _ = sales.named_lines
    # Row counts already rule out hot keys among the small accounts, so skip skew sampling for them.
    return union_by_name(
        [number_lines(large), number_lines(small, sample_from=small.limit(0))]
    )


def highest_order_value(sales: Sales) -> DataFrame:
    """Return each customer's maximum order line value."""
    return sales.customers().select(
        *CUSTOMER, col("highest_sale").alias("highest_order_value")
    )


def largest_whole_order(sales: Sales) -> DataFrame:
    """Return each customer's largest order by the sum of its lines, including ties."""
    orders = materialize(_aggregate_orders(sales.lines))
    largest_orders = sales.name_each(
        rows_at_group_max(orders, ["customer_id"], "total")
    )
    order_value = shown(col("total")).alias("order_value")
    return largest_orders.select(*CUSTOMER, "order_id", order_value, "line_count")


def single_line_customers(sales: Sales) -> DataFrame:
    """Return customers with exactly one line that has a non-null order id, sorted by name."""
    customers = sales.customers().filter(col("order_count") == 1)
    return customers.select(*CUSTOMER, "order_count").orderBy(
        "customer_name", "customer_id"
    )


def single_order_customers(sales: Sales) -> DataFrame:
    """Return customers with exactly one order, regardless of its line count."""
    single_orders = (
        sales.lines.dropna(subset=["customer_id", "order_id"])
        .groupBy("customer_id")
        .agg(
            F.min("order_id").alias("order_id"),
            F.max("order_id").alias("last_order_id"),
            count("*").alias("line_count"),
        )
        .filter(col("order_id") == col("last_order_id"))
    )
    return sales.with_names(single_orders).select(*CUSTOMER, "order_id", "line_count")


def customer_totals(sales: Sales) -> DataFrame:
    """Return total sales per customer."""
    return sales.customers().select(*CUSTOMER, _total_sales())


def above_line_average(sales: Sales) -> DataFrame:
    """Return customers whose rounded total exceeds the mean sales per *line*, sorted by id."""
    sales.accounts(keep=True)
    mean = sales.mean_line()
    above_mean = sales.customers().filter(mean.is_below(round_to_cents(col("total"))))
    report = above_mean.select(
        *CUSTOMER, _total_sales(), mean.shown().alias("avg_sales")
    )
    return report.orderBy(*CUSTOMER)


def above_average_customers(sales: Sales) -> DataFrame:
    """Return customers whose total exceeds the mean sales per *account*."""
    is_above_mean = _is_above_mean_account(sales)
    return sales.customers().filter(is_above_mean).select(*CUSTOMER, _total_sales())


def customer_rank(sales: Sales) -> DataFrame:
    """Rank all customers by total sales; those with a null total share the last rank."""
    return sales.ranking().select(*CUSTOMER, _total_sales(), "sales_rank")


def leaderboard(sales: Sales) -> DataFrame:
    """Return all customer names in rank order, with their unrounded totals."""
    total = col("total").cast("double").alias("total_sales")
    ranked = sales.ranking().orderBy("sales_rank", *CUSTOMER)
    return ranked.select("customer_name", total, "sales_rank")


def top_ranked(sales: Sales, k: int = 3) -> DataFrame:
    """Return customers whose account ranks in the top ``k``, including ties.

    Accounts are ranked before names are joined, and the null customer id also takes a rank.
    """
    top_accounts = top_k_with_ties(sales.accounts(keep=True), "total", k, "sales_rank")
    return sales.with_names(top_accounts).select(
        *CUSTOMER, _total_sales(), "sales_rank"
    )


def top_customers(sales: Sales, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by rounded total, breaking ties by id and name."""
    return _top_k_customers(sales, desc("total"), k)


def bottom_customers(sales: Sales, k: int = 5) -> DataFrame:
    """Return the bottom ``k`` customers by rounded total, excluding null totals."""
    return _top_k_customers(sales, asc("total"), k)


def top_products(lines: DataFrame, product_rows: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products per category by total sales, including ties."""
    totals = (
        lines.groupBy("product_id")
        .agg(F.sum(to_decimal(col("sales"))).alias("total"))
        .dropna()
    )
    categories = product_rows.select("category", "product_id").dropna().distinct()
    products = materialize(
        lookup(categories, totals, "product_id", sample_from=product_rows)
    )
    top_k = top_k_with_ties(products, "total", k, "sales_rank", keys=["category"])
    return top_k.select("category", "product_id", _total_sales(), "sales_rank")


def customer_insights(sales: Sales, k: int = 5) -> DataFrame:
    """Return one row per customer with top-k, bottom-k, single-line and above-average flags."""
    is_above_mean = _is_above_mean_account(sales)
    customers = sales.customers(keep=True)

    def is_customer_in(subset: DataFrame) -> Column:
        customer = struct(*CUSTOMER)
        return array_contains(subset.agg(collect_list(customer)).scalar(), customer)

    return customers.select(
        *CUSTOMER,
        _total_sales(),
        "order_count",
        col("highest_sale").alias("highest_order_value"),
        is_customer_in(top_customers(sales, k)).alias("is_top"),
        is_customer_in(bottom_customers(sales, k)).alias("is_bottom"),
        (col("order_count") == 1).alias("is_single"),
        coalesce(is_above_mean, lit(False)).alias("is_above_average"),
    )


def write_customer_insights(extract: DataFrame, output: str, k: int = 5) -> DataFrame:
    """Write an extract's insight report as the table ``output/customer_insights``; return it."""
    report = customer_insights(Sales.from_extract(extract), k)
    return overwrite(report, f"{output}/customer_insights")


REPORTS: dict[str, Callable[[Sales], DataFrame]] = {
    "store_line_numbers": line_numbers,
    "store_lines_above_average": lines_above_average,
    "store_highest_line": highest_line,
    "store_leaderboard": leaderboard,
    "store_customer_rank": customer_rank,
    "store_top_ranked": top_ranked,
    "store_customer_totals": customer_totals,
    "store_above_line_average": above_line_average,
    "store_above_average_customers": above_average_customers,
    "store_top_customers": top_customers,
    "store_bottom_customers": bottom_customers,
    "store_single_line_customers": single_line_customers,
    "store_highest_order_value": highest_order_value,
}


def run_reports(raw: DataFrame, output: str) -> DataFrame:
    """Split an extract into ``output/tables`` and write every report to ``output/reports``.

    Sales totals, customer name joins and rankings are computed once and shared by all reports.
    Returns the row count of each report.
    """
    spark = raw.sparkSession
    snapshot = load_extract(Database(spark, f"{output}/tables"), raw)
    sales = Sales(snapshot.table("orders"), snapshot.table("customers"))
    sales.accounts(keep=True)
    sales.customers(keep=True)
    sales.ranking(keep=True)
    sales.keep_named_lines()
    builders = {name: partial(report, sales) for name, report in REPORTS.items()}
    return row_counts(write_reports(spark, builders, f"{output}/reports"), "report")


def _total_sales() -> Column:
    return shown(col("total")).alias("total_sales")


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    keys = ["customer_id", "order_id"]
    return (
        lines.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            F.sum(to_decimal(col("sales"))).alias("total"),
            count("*").alias("line_count"),
        )
    )


def _is_above_mean_account(sales: Sales) -> Column:
    """Check if ``total`` exceeds the account mean, which counts each id once, including null."""
    total = col("total")
    return Mean.of(sales.accounts(keep=True), total).is_below(total)


def _top_k_customers(sales: Sales, sort_order: Column, k: int) -> DataFrame:
    rounded = (
        sales.customers()
        .dropna(subset="total")
        .withColumn("total", round_to_cents(col("total")))
    )
    top_k = rounded.orderBy(sort_order, *map(asc_nulls_last, CUSTOMER)).limit(k)
    return top_k.select(*CUSTOMER, _total_sales())
