"""Jobs that rewrite the product table.

Each job replaces the table in a single commit and is idempotent on ``run_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    min_by,
    raise_error,
    when,
)

from tillstone.operators.changes import latest_per_key, update_where
from tillstone.operators.constraints import ENTRY_NO, apply_defaults, is_malformed
from tillstone.plans.shop.loading import quarantine_table_name
from tillstone.plans.shop.schema import ORDER_ITEMS, PRODUCTS
from tillstone.sources.database import Database, IdempotencyKey
from tillstone.sources.scratch import materialize

STOCK_CHANGES = "stock_changes"
PRODUCT_MERGES = "product_merges"


def with_units_ordered(products: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``units_ordered``, the total item quantity per product, or 0 if it has no items."""
    totals = items.groupBy("product_id").agg(F.sum("quantity").alias("units_ordered"))
    return products.join(totals, "product_id", "left").fillna({"units_ordered": 0})


def reduce_stock(database: Database, item_log: DataFrame, run_id: str) -> DataFrame:
    """Deduct ordered quantities from stock; return every product's stock before and after.

    Malformed items are ignored and the rest are deduplicated by ``item_id``. A product with
    insufficient stock for all its orders is left unchanged and flagged ``is_refused``.
    """
    run = IdempotencyKey("reduce_stock", run_id)
    snapshot = database.snapshot()
    if snapshot.has_applied(run):
        return snapshot.rows_of(run, STOCK_CHANGES)

    items = (
        apply_defaults(item_log, ORDER_ITEMS)
        .filter(~is_malformed(ORDER_ITEMS))
        .groupBy("item_id")
        .agg(
            *(min_by(name, ENTRY_NO).alias(name) for name in ("product_id", "quantity"))
        )
    )
    products = materialize(with_units_ordered(snapshot.table(PRODUCTS.name), items))
    stock = col("stock_qty")
    units = col("units_ordered")
    exceeds_stock = (units > 0) & (units > stock)
    stock_after = when(exceeds_stock, stock).otherwise(stock - units).cast("int")
    changes = products.select(
        "product_id",
        stock.alias("stock_before"),
        units,
        exceeds_stock.alias("is_refused"),
        stock_after.alias("stock_after"),
    )
    committed = database.commit(
        snapshot,
        append={STOCK_CHANGES: run.tag(changes)},
        replace={
            PRODUCTS.name: products.withColumn("stock_qty", stock_after).drop(
                "units_ordered"
            )
        },
        run=run,
    )
    return committed.rows_of(run, STOCK_CHANGES)


def update_products(
    database: Database,
    condition: Column,
    assignments: Mapping[str, Column],
    run_id: str,
) -> DataFrame:
    """Update the products that match a condition; return the product table.

    If a new value does not fit its column type, or violates a constraint after the cast, the job
    fails and no product is updated.
    """
    if PRODUCTS.primary_key.name in assignments:
        raise ValueError("a product's id cannot be changed, since items refer to it")
    run = IdempotencyKey("update_products", run_id)
    snapshot = database.snapshot()
    if not snapshot.has_applied(run):
        is_matched = col("_is_picked")
        flagged = snapshot.table(PRODUCTS.name).withColumn("_is_picked", condition)
        updated = (
            update_where(flagged, is_matched, assignments)
            .withColumns(
                {name: _cast_to_declared_type(name, is_matched) for name in assignments}
            )
            .withColumns(
                {name: _enforce_constraints(name, is_matched) for name in assignments}
            )
        )
        replacements = {PRODUCTS.name: updated.drop("_is_picked")}
        snapshot = database.commit(snapshot, replace=replacements, run=run)
    return snapshot.table(PRODUCTS.name)


def upsert_products(database: Database, feed: DataFrame, run_id: str) -> DataFrame:
    """Upsert a product feed into the table; return the table with a ``merge_action`` per row.

    The latest valid row per product is applied, and malformed rows are quarantined. A row that
    omits ``stock_qty`` updates the other columns and preserves the existing stock.
    """
    run = IdempotencyKey("upsert_products", run_id)
    snapshot = database.snapshot()
    if not snapshot.has_applied(run):
        is_stock_omitted = expr(PRODUCTS["stock_qty"].is_omitted)
        incoming = apply_defaults(
            feed.withColumn("keeps_stock", is_stock_omitted), PRODUCTS
        )
        malformed = is_malformed(PRODUCTS)
        rejected = incoming.filter(malformed).select(
            *feed.columns, lit("malformed").alias("verdict")
        )
        merged = materialize(
            _upsert_products(snapshot.table(PRODUCTS.name), incoming.filter(~malformed))
        )
        actions = merged.select("product_id", "merge_action").dropna()
        snapshot = database.commit(
            snapshot,
            append={
                quarantine_table_name(PRODUCTS): run.tag(rejected),
                PRODUCT_MERGES: run.tag(actions),
            },
            replace={PRODUCTS.name: merged.drop("merge_action")},
            run=run,
        )
    actions = snapshot.rows_of(run, PRODUCT_MERGES)
    products = snapshot.table(PRODUCTS.name)
    return products.join(actions, "product_id", "left").fillna({"merge_action": "kept"})


def _upsert_products(stored: DataFrame, valid_feed: DataFrame) -> DataFrame:
    """Return the merged products; ``merge_action`` is null for those absent from the feed."""
    incoming = valid_feed.select(ENTRY_NO, "keeps_stock", *stored.columns)
    source = latest_per_key(incoming, "product_id", [ENTRY_NO]).alias("new")
    target = stored.withColumn("is_stored", lit(True)).alias("old")
    in_source = col(ENTRY_NO).isNotNull()
    in_target = col("is_stored").isNotNull()

    def merge_column(name: str) -> Column:
        use_source = in_source
        if name == "stock_qty":
            use_source &= ~(in_target & col("keeps_stock"))
        return (
            when(use_source, col(f"new.{name}"))
            .otherwise(col(f"old.{name}"))
            .alias(name)
        )

    action = when(in_source & in_target, "updated").when(in_source, "inserted")
    return target.join(source, "product_id", "full").select(
        "product_id",
        *map(merge_column, stored.columns[1:]),
        action.alias("merge_action"),
    )


def _cast_to_declared_type(name: str, is_updated: Column) -> Column:
    """Validate and cast the column to its declared type; rounding may then violate a constraint."""
    return _enforce_constraints(name, is_updated).try_cast(PRODUCTS[name].data_type)


def _enforce_constraints(name: str, is_updated: Column) -> Column:
    """Return the column, raising on evaluation if an updated value violates a constraint."""
    message = format_string(f"%s is no valid {name} for product %d", name, "product_id")
    is_invalid = is_updated & expr(" OR ".join(PRODUCTS[name].faults.values()))
    return when(is_invalid, raise_error(message)).otherwise(col(name))
