"""Shared sales DataFrames used by the reports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nanvl

from tillstone.functions.money import to_decimal
from tillstone.operators import joins
from tillstone.operators.averages import Mean
from tillstone.operators.joins import lookup
from tillstone.operators.ranking import global_rank
from tillstone.plans.store.extract import project, split
from tillstone.sources.scratch import materialize, materialize_partitioned

CUSTOMER = ("customer_id", "customer_name")


class CustomerLines(NamedTuple):
    """Materialized order lines, with one row per line and customer name.

    ``large`` holds all lines of accounts that may be too large for a single task, and ``small``
    holds the rest. ``highest`` holds the lines from both whose sales equal the account maximum.
    """

    large: DataFrame
    small: DataFrame
    highest: DataFrame


def known_sales() -> Column:
    """Return the ``sales`` column with NaN replaced by null."""
    return nanvl(col("sales"), lit(None))


def compute_account_totals(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by customer ID, including the null ID.

    ``total`` is the exact sum of the non-null amounts, and ``priced_lines`` is their count.
    ``order_count`` counts lines with an order ID, ``line_count`` counts all lines, and
    ``highest_sale`` is the maximum sales value.
    """
    amount = col("amount")
    return (
        lines.withColumn("amount", to_decimal(col("sales")))
        .groupBy("customer_id")
        .agg(
            F.sum(amount).alias("total"),
            count(amount).alias("priced_lines"),
            count("order_id").alias("order_count"),
            count("*").alias("line_count"),
            F.max(known_sales()).alias("highest_sale"),
        )
    )


class Sales:
    """Deduplicated order lines, per-account totals and customer names.

    A customer is an (ID, name) pair. An ID can have many addresses, and joining to those would
    fan out its sales, so lines are aggregated by ID before being joined to the ID's distinct
    names.
    """

    def __init__(
        self,
        lines: DataFrame,
        customer_rows: DataFrame,
        line_rows: DataFrame | None = None,
    ) -> None:
        """Initialize from the split tables. ``line_rows`` holds the lines before deduplication."""
        self.lines = lines
        self.line_rows = lines if line_rows is None else line_rows
        self.named_lines: CustomerLines | None = None
        self._names = (
            customer_rows.select(*CUSTOMER).dropna(subset="customer_id").distinct()
        )
        self._kept_accounts: DataFrame | None = None
        self._kept_customers: DataFrame | None = None
        self._kept_ranking: DataFrame | None = None

    @classmethod
    def from_extract(cls, extract: DataFrame) -> Sales:
        """Build from the denormalized extract, which may contain duplicate order lines."""
        return cls(split(extract, "orders"), extract, project(extract, "orders"))

    def accounts(self, keep: bool = False) -> DataFrame:
        """Return the per-account totals from ``compute_account_totals``.

        If ``keep`` is true, the result is materialized immediately and reused by later calls.
        """
        if self._kept_accounts is not None:
            return self._kept_accounts
        accounts = compute_account_totals(self.lines)
        if keep:
            accounts = self._kept_accounts = materialize(accounts)
        return accounts

    def customers(self, keep: bool = False) -> DataFrame:
        """Return each customer with their account totals. See ``accounts`` for ``keep``."""
        if self._kept_customers is not None:
            return self._kept_customers
        customers = self.with_names(self.accounts())
        if keep:
            customers = self._kept_customers = materialize(customers)
            self._names = customers.select(*CUSTOMER)
        return customers

    def ranking(self, keep: bool = False) -> DataFrame:
        """Return each customer's ``total`` and ``sales_rank``. See ``accounts`` for ``keep``."""
        if self._kept_ranking is not None:
            return self._kept_ranking
        ranking = global_rank(
            self.customers().select(*CUSTOMER, "total"), "total", "sales_rank"
        )
        if keep:
            ranking = self._kept_ranking = materialize(ranking)
        return ranking

    def mean_line(self) -> Mean:
        """Return the mean sales per line, reusing materialized account totals if available."""
        if self._kept_accounts is None:
            return Mean.of(self.lines, to_decimal(col("sales")))
        return Mean.from_aggregates(
            self._kept_accounts, F.sum("total"), F.sum("priced_lines")
        )

    def line_sales(self) -> DataFrame:
        """Return each line's ID columns and ``sales``, with NaN replaced by null."""
        return self.lines.select(
            "id", "customer_id", "order_id", known_sales().alias("sales")
        )

    def keep_named_lines(self) -> None:
        """Join ``line_sales`` to customers once and materialize the result as ``named_lines``."""
        customers = self.customers(keep=True).select(
            *CUSTOMER,
            "highest_sale",
            (col("line_count") > joins.ROWS_PER_LANE).alias("is_large"),
        )
        joined = self.name_each(self.line_sales(), customers)
        flagged = joined.withColumn("is_highest", col("sales") == col("highest_sale"))
        read_partition = materialize_partitioned(
            flagged.drop("highest_sale"), ["is_large", "is_highest"]
        )
        self.named_lines = CustomerLines(
            large=read_partition("is_large", True),
            small=read_partition("is_large", False),
            highest=read_partition("is_highest", True),
        )

    def with_names(self, accounts: DataFrame) -> DataFrame:
        """Join customer names to a table with one row per account, giving one row per name.

        Both sides are aggregated, so an ID with many order lines does not skew the join.
        """
        return self._names.join(accounts, "customer_id")

    def name_each(
        self, rows: DataFrame, customers: DataFrame | None = None
    ) -> DataFrame:
        """Join customer names to lines or orders that may be skewed on customer ID.

        Each row appears once per name. Pass ``customers`` to join names with additional columns.
        """
        names = self._names if customers is None else customers
        return lookup(rows, names, "customer_id", sample_from=self.line_rows)
