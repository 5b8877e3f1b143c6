"""Idempotent full and incremental loads of the extract into database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tillstone.operators.changes import (
    filter_to_value_range,
    latest_per_key,
    rows_not_in,
)
from tillstone.operators.combining import union_by_name
from tillstone.operators.profiling import row_counts
from tillstone.plans.store.extract import (
    LOADED_AT,
    TABLE_COLUMNS,
    split,
    standardize,
    table_schema,
    with_load_time,
)
from tillstone.session import run_concurrently
from tillstone.sources.database import Database, Snapshot
from tillstone.sources.scratch import materialize

CURRENT_CUSTOMERS = "current_customers"

_RECENCY_COLUMNS = ("last_order_date", LOADED_AT, "row_id")


def load_extract(database: Database, raw: DataFrame) -> Snapshot:
    """Overwrite the three tables with the distinct rows of this extract."""
    extract = standardize(raw)
    tables = {table: split(extract, table) for table in TABLE_COLUMNS}
    return database.commit(_ensure_tables(database), replace=tables)


def table_sizes(snapshot: Snapshot) -> DataFrame:
    """Count the rows, distinct keys and null-key rows of each table."""

    def profile_table(table: str) -> DataFrame:
        df = snapshot.table(table)
        key = col(df.columns[0])
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key).alias("key_count"),
            count_if(key.isNull()).alias("null_key_rows"),
        )

    return union_by_name(map(profile_table, TABLE_COLUMNS))


def append_delivery(database: Database, raw: DataFrame) -> DataFrame:
    """Append distinct rows not already in the three tables and return per-table load counts.

    A corrected line differs from the original, so it is appended as a new row.
    """
    batch = standardize(raw)
    before = _ensure_tables(database)
    deduplicated = run_concurrently(
        database.spark, lambda table: materialize(split(batch, table)), TABLE_COLUMNS
    )
    incoming = dict(zip(TABLE_COLUMNS, deduplicated))
    existing = {table: before.table(table) for table in TABLE_COLUMNS}
    pruned = {
        **existing,
        "orders": filter_to_value_range(
            existing["orders"], incoming["orders"], "order_date"
        ),
    }
    after = database.commit(
        before,
        {table: rows_not_in(incoming[table], pruned[table]) for table in TABLE_COLUMNS},
    )

    def count_rows(tables: dict[str, DataFrame], count_col: str) -> DataFrame:
        return row_counts(tables, "table_name").withColumnRenamed(
            "row_count", count_col
        )

    rows_added = (col("rows_after") - col("rows_before")).alias("rows_added")
    return (
        count_rows(existing, "rows_before")
        .join(count_rows(incoming, "rows_offered"), "table_name")
        .join(
            count_rows({table: after.table(table) for table in existing}, "rows_after"),
            "table_name",
        )
        .select("table_name", "rows_before", "rows_offered", rows_added, "rows_after")
    )


def merge_current_customers(database: Database, raw: DataFrame) -> DataFrame:
    """Upsert the latest name and address per id into ``current_customers`` and return that table.

    The latest row is chosen by order date, then load time, then row id. The table stores all three,
    so batches can arrive in any order and a late-arriving order never overwrites a newer one.
    """
    batch = with_load_time(standardize(raw)).withColumnRenamed(
        "order_date", "last_order_date"
    )
    candidates = batch.dropna(subset="customer_id").select(
        *TABLE_COLUMNS["customers"], *_RECENCY_COLUMNS
    )
    snapshot = database.snapshot()
    if CURRENT_CUSTOMERS in snapshot:
        candidates = candidates.unionByName(snapshot.table(CURRENT_CUSTOMERS))
    latest = latest_per_key(candidates, "customer_id", _RECENCY_COLUMNS)
    committed = database.commit(snapshot, replace={CURRENT_CUSTOMERS: latest})
    return committed.table(CURRENT_CUSTOMERS).drop(LOADED_AT, "row_id")


def _ensure_tables(database: Database) -> Snapshot:
    return database.create_tables(
        {table: table_schema(table) for table in TABLE_COLUMNS}
    )
