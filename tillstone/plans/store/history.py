"""Customer name and address history (SCD Type 2), updated incrementally per batch.

A late-arriving order can split an existing version, so the history table alone is not enough to
merge a batch. Two state tables support it: the distinct order lines seen so far, and the latest
attributes and line count per customer and order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, last, lead, lit, struct

from tillstone.functions.columns import fingerprint
from tillstone.operators.changes import filter_to_value_range
from tillstone.operators.combining import union_by_name
from tillstone.operators.joins import lookup
from tillstone.plans.store.extract import (
    LOADED_AT,
    TABLE_COLUMNS,
    standardize,
    with_load_time,
)
from tillstone.sources.database import Database
from tillstone.sources.scratch import materialize

CUSTOMER_HISTORY = "customer_history"

_DAYS_TABLE = "customer_history_days"
_LINES_TABLE = "customer_history_lines"
_CUSTOMER_DAY_KEY = ["customer_id", "order_date"]
_ATTRIBUTE_COLUMNS = TABLE_COLUMNS["customers"][1:]


def merge_history(database: Database, raw: DataFrame) -> DataFrame:
    """Merge a batch into ``customer_history`` and return that table.

    A customer's attributes on a date come from their latest row for that date, ordered by load
    time, row id, then the attributes themselves. A version is valid from ``valid_from`` (inclusive)
    to ``valid_to`` (exclusive, null for the current version). Rows with a null customer id or order
    date are ignored. The merge is idempotent, and batches may arrive in any order.
    """
    batch = with_load_time(standardize(raw)).dropna(subset=_CUSTOMER_DAY_KEY)
    line_hash = fingerprint(
        batch.schema[name] for name in TABLE_COLUMNS["orders"]
    ).alias("line")
    lines = batch.select(*_CUSTOMER_DAY_KEY, line_hash).distinct()
    customer_rows = batch.select(
        *_CUSTOMER_DAY_KEY,
        struct(LOADED_AT, "row_id", *_ATTRIBUTE_COLUMNS).alias("latest"),
    )
    template = _aggregate_by_day(customer_rows.withColumn("line_count", lit(0)))
    snapshot = database.create_tables(
        {
            _LINES_TABLE: lines.schema,
            _DAYS_TABLE: template.schema,
            CUSTOMER_HISTORY: _build_versions(template).schema,
        }
    )

    existing_lines = filter_to_value_range(
        snapshot.table(_LINES_TABLE), batch, "order_date"
    )
    new_lines = materialize(lines.join(existing_lines, lines.columns, "anti"))
    line_counts = new_lines.select(*_CUSTOMER_DAY_KEY, lit(1).alias("line_count"))
    batch_daily = materialize(
        _aggregate_by_day(union_by_name([customer_rows, line_counts]))
    )
    affected_customers = batch_daily.select("customer_id").distinct()

    def filter_existing(table: str, how: str) -> DataFrame:
        return snapshot.table(table).join(affected_customers, "customer_id", how)

    daily = materialize(
        _aggregate_by_day(
            union_by_name([batch_daily, filter_existing(_DAYS_TABLE, "semi")])
        )
    )
    updates = {_DAYS_TABLE: daily, CUSTOMER_HISTORY: _build_versions(daily)}
    tables = {
        name: union_by_name([df, filter_existing(name, "anti")])
        for name, df in updates.items()
    }
    return database.commit(snapshot, {_LINES_TABLE: new_lines}, tables).table(
        CUSTOMER_HISTORY
    )


def join_customer_as_of_order(lines: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each line to the customer version valid on its order date, or nulls if none is.

    Versions are matched to distinct dates rather than to lines, which avoids a Cartesian product
    for a customer with millions of lines and a version for every day.
    """
    dates = (
        lines.select(_CUSTOMER_DAY_KEY)
        .dropna()
        .distinct()
        .withColumn("is_asked", lit(True))
    )
    version = struct("version_no", *_ATTRIBUTE_COLUMNS).alias("version")
    version_starts = history.select(
        "customer_id", col("valid_from").alias("order_date"), version
    )
    window = Window.partitionBy("customer_id").orderBy("order_date", "is_asked")
    forward_filled = union_by_name([version_starts, dates]).withColumn(
        "version", last("version", True).over(window)
    )
    return lookup(
        lines,
        forward_filled.filter("is_asked").select(*_CUSTOMER_DAY_KEY, "version.*"),
        _CUSTOMER_DAY_KEY,
        "left",
    )


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy(_CUSTOMER_DAY_KEY).agg(
        F.max("latest").alias("latest"), F.sum("line_count").alias("line_count")
    )


def _build_versions(daily: DataFrame) -> DataFrame:
    """Collapse runs of unchanged attributes into versions. Input is one row per customer and date."""
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    attributes = struct(
        *(col("latest")[name].alias(name) for name in _ATTRIBUTE_COLUMNS)
    )
    is_change = ~col("details").eqNullSafe(lag("details").over(date_window))
    version_window = Window.partitionBy("customer_id").orderBy("version_no")
    return (
        daily.withColumn("details", attributes)
        .withColumn("is_change", is_change)
        .withColumn("version_no", count_if("is_change").over(date_window))
        .groupBy("customer_id", "version_no", "details")
        .agg(
            F.min("order_date").alias("valid_from"),
            F.sum("line_count").alias("line_count"),
        )
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "customer_id",
            "version_no",
            "details.*",
            "valid_from",
            "valid_to",
            "line_count",
        )
    )
