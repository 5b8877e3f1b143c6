"""Order transactions that atomically insert orders and their items and decrement stock.

A transaction consists of all incoming orders and items that share a ``batch_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillstone.operators.combining import union_by_name
from tillstone.operators.constraints import (
    BATCH_ID,
    ENTRY_NO,
    apply_defaults,
    as_violations,
    batch_violations,
    cast_to_table_schema,
    is_malformed,
)
from tillstone.operators.joins import lookup
from tillstone.operators.settlement import REPLAY_LIMIT, find_failed_claims
from tillstone.plans.shop.products import with_units_ordered
from tillstone.plans.shop.schema import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    read_parent_tables,
)
from tillstone.sources.database import Database, IdempotencyKey, Snapshot
from tillstone.sources.scratch import materialize

TRANSACTIONS = "transactions"
# Rollback reasons in priority order. If several apply, the first is reported.
ROLLBACK_REASONS = ("malformed", "orphan", "duplicate", "out_of_stock")


@dataclass(frozen=True)
class _TransactionInputs:
    """Incoming orders and items with defaults applied, and the snapshot to validate against."""

    snapshot: Snapshot
    orders: DataFrame
    items: DataFrame

    @classmethod
    def of(
        cls, snapshot: Snapshot, orders: DataFrame, items: DataFrame
    ) -> _TransactionInputs:
        return cls(
            snapshot, apply_defaults(orders, ORDERS), apply_defaults(items, ORDER_ITEMS)
        )

    def without(self, transactions: DataFrame) -> _TransactionInputs:
        """Return a copy that excludes rows whose ``batch_id`` appears in ``transactions``."""
        excluded_ids = transactions.select(BATCH_ID)
        orders = lookup(self.orders, excluded_ids, BATCH_ID, "anti")
        items = lookup(self.items, excluded_ids, BATCH_ID, "anti")
        return _TransactionInputs(self.snapshot, orders, items)

    def own_violations(self) -> DataFrame:
        """Return the constraint violations that are independent of other transactions."""
        read_table = self.snapshot.table
        order_parents = read_parent_tables(self.snapshot, ORDERS)
        item_parents = {PRODUCTS.name: read_table(PRODUCTS.name)}
        return union_by_name(
            [
                batch_violations(
                    self.orders, ORDERS, read_table(ORDERS.name), order_parents
                ),
                batch_violations(
                    self.items, ORDER_ITEMS, read_table(ORDER_ITEMS.name), item_parents
                ),
            ]
        )

    def awaited_orders(self) -> DataFrame:
        """Return order ids referenced by items but neither stored nor in the same transaction."""
        join_keys = [BATCH_ID, "order_id"]
        order_refs = self.items.select(join_keys).dropna().distinct()
        external_refs = order_refs.join(
            self.orders.select(join_keys).distinct(), join_keys, "anti"
        )
        stored_ids = self.snapshot.table(ORDERS.name).select("order_id")
        return lookup(
            external_refs, stored_ids, "order_id", "anti", sample_from=self.items
        )

    def demand(self) -> DataFrame:
        """Return the requested ``units`` and available stock per transaction and stored product."""
        requested_units = self.items.groupBy(BATCH_ID, "product_id").agg(
            F.sum("quantity").alias("units")
        )
        stock = self.snapshot.table(PRODUCTS.name).select("product_id", "stock_qty")
        return lookup(requested_units, stock, "product_id", sample_from=self.items)


def precheck_transactions(
    snapshot: Snapshot, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Report whether each transaction would commit on its own, with failure counts per table."""
    inputs = _TransactionInputs.of(snapshot, orders, items)
    orphan_items = lookup(
        inputs.items, inputs.awaited_orders(), [BATCH_ID, "order_id"], "semi"
    )
    violations = union_by_name(
        [
            inputs.own_violations(),
            as_violations(orphan_items, ORDER_ITEMS, "foreign_key", "order_id"),
        ]
    )
    invalid_rows = violations.select(BATCH_ID, "table_name", ENTRY_NO).distinct()
    well_formed = replace(inputs, items=inputs.items.filter(~is_malformed(ORDER_ITEMS)))
    stock_shortages = well_formed.demand().filter(col("units") > col("stock_qty"))
    check_results = union_by_name(
        [
            invalid_rows.drop(ENTRY_NO),
            stock_shortages.select(BATCH_ID, lit(PRODUCTS.name).alias("table_name")),
            orders.select(BATCH_ID),
            items.select(BATCH_ID),
        ]
    )
    table = col("table_name")
    return check_results.groupBy(BATCH_ID).agg(
        count_if(table == ORDERS.name).alias("bad_orders"),
        count_if(table == ORDER_ITEMS.name).alias("bad_items"),
        count_if(table == PRODUCTS.name).alias("short_products"),
        (count(table) == 0).alias("would_commit"),
    )


def place_orders(
    database: Database,
    orders: DataFrame,
    items: DataFrame,
    run_id: str,
    replay_limit: int = REPLAY_LIMIT,
) -> DataFrame:
    """Apply transactions as if run serially by ascending ``batch_id`` and return their outcomes.

    A transaction that violates a constraint or exceeds the available stock is rolled back, leaving
    its ids and stock available to later transactions. Orders, items, products and the
    ``transactions`` table, which records each outcome, are updated in a single commit. Each
    rollback records a ``detail`` and the first of ``ROLLBACK_REASONS`` that applies to the table
    state at that point in the sequence.

    The job is idempotent: a rerun with the same ``run_id`` changes nothing and returns the same
    outcomes.
    """
    run_key = IdempotencyKey("place_orders", run_id)
    snapshot = database.snapshot()
    if snapshot.has_applied(run_key):
        return snapshot.rows_of(run_key, TRANSACTIONS)

    inputs = _TransactionInputs.of(snapshot, orders, items)
    rollbacks = _find_rollbacks(inputs, replay_limit)
    accepted = inputs.without(rollbacks)
    updated_products = (
        with_units_ordered(snapshot.table(PRODUCTS.name), accepted.items)
        .withColumn("stock_qty", col("stock_qty") - col("units_ordered"))
        .drop("units_ordered")
    )
    appends = {
        ORDERS.name: cast_to_table_schema(accepted.orders, ORDERS),
        ORDER_ITEMS.name: cast_to_table_schema(accepted.items, ORDER_ITEMS),
        TRANSACTIONS: run_key.tag(_build_outcomes(accepted, rollbacks)),
    }
    new_snapshot = database.commit(
        snapshot, appends, {PRODUCTS.name: updated_products}, run_key
    )
    return new_snapshot.rows_of(run_key, TRANSACTIONS)


def count_rollbacks(
    outcomes: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Count rolled-back transactions and their incoming rows for each of ``ROLLBACK_REASONS``."""
    incoming_rows = union_by_name(
        [
            orders.select(BATCH_ID, lit(1).alias("order_rows")),
            items.select(BATCH_ID, lit(1).alias("item_rows")),
        ]
    )
    row_count_aggs = [
        zeroifnull(F.sum(name)).alias(name) for name in ("order_rows", "item_rows")
    ]
    rolled_back = outcomes.filter(~col("is_committed")).select(BATCH_ID, "reason")
    rollback_row_counts = rolled_back.join(
        incoming_rows.groupBy(BATCH_ID).agg(*row_count_aggs), BATCH_ID
    )
    all_reasons = orders.sparkSession.range(1).select(
        explode(lit([*ROLLBACK_REASONS])).alias("reason")
    )
    return (
        union_by_name([rollback_row_counts, all_reasons])
        .groupBy("reason", _reason_priority().alias("precedence"))
        .agg(count(BATCH_ID).alias("transaction_count"), *row_count_aggs)
    )


def _reason_priority() -> Column:
    return array_position(lit([*ROLLBACK_REASONS]), col("reason")).cast("int")


def _find_rollbacks(inputs: _TransactionInputs, replay_limit: int) -> DataFrame:
    """Return the ``batch_id``, ``reason`` and ``detail`` of each transaction to roll back."""
    rule_kind = col("rule_kind")
    validation_failures = inputs.own_violations().select(
        BATCH_ID,
        when(rule_kind == "foreign_key", "orphan")
        .when(rule_kind == "primary_key", "duplicate")
        .otherwise("malformed")
        .alias("reason"),
        format_string("%s rule on %s.%s", rule_kind, "table_name", "column_name").alias(
            "detail"
        ),
    )
    invalid_batches = materialize(_select_primary_reasons(validation_failures))
    failed_claims = find_failed_claims(
        _build_requirements(inputs, inputs.without(invalid_batches)), replay_limit
    )
    claim_failure_reasons = failed_claims.select(
        col("turn").alias(BATCH_ID),
        when(col("at_least") > 0, "orphan")
        .when(col("kind") == "product_id", "out_of_stock")
        .otherwise("duplicate")
        .alias("reason"),
        format_string("%s %d", "kind", "resource").alias("detail"),
    )
    return materialize(
        _select_primary_reasons(union_by_name([invalid_batches, claim_failure_reasons]))
    )


def _select_primary_reasons(failures: DataFrame) -> DataFrame:
    primary_reason = F.min(struct(_reason_priority(), "reason", "detail")).alias(
        "first"
    )
    return (
        failures.groupBy(BATCH_ID)
        .agg(primary_reason)
        .select(BATCH_ID, "first.reason", "first.detail")
    )


def _build_requirements(
    inputs: _TransactionInputs, valid_inputs: _TransactionInputs
) -> DataFrame:
    """Build each transaction's preconditions: unused ids, existing orders and sufficient stock.

    Only valid transactions can consume ids or stock. Invalid ones are still checked for missing
    parent orders, which does not affect other transactions and shows whether they are also orphans.
    """

    def build_claims(df: DataFrame, key: str, **claim_exprs: int | str) -> DataFrame:
        return df.selectExpr(
            f"{BATCH_ID} AS turn",
            f"'{key}' AS kind",
            f"{key} AS resource",
            *(f"bigint({value}) AS {name}" for name, value in claim_exprs.items()),
        )

    remaining_stock = "stock_qty - units"
    return union_by_name(
        [
            build_claims(
                valid_inputs.orders, "order_id", amount=1, at_least=0, at_most=0
            ),
            build_claims(
                valid_inputs.items, "item_id", amount=1, at_least=0, at_most=0
            ),
            build_claims(
                inputs.awaited_orders(), "order_id", amount=0, at_least=1, at_most=1
            ),
            build_claims(
                valid_inputs.demand(),
                "product_id",
                amount="units",
                at_least=0,
                at_most=remaining_stock,
            ),
        ]
    )


def _build_outcomes(accepted: _TransactionInputs, rollbacks: DataFrame) -> DataFrame:
    inserted_rows = union_by_name(
        [
            accepted.orders.select(BATCH_ID, "order_id"),
            accepted.items.select(BATCH_ID, "item_id", "quantity"),
        ]
    )
    metrics = {
        "orders_added": count("order_id"),
        "items_added": count("item_id"),
        "units_taken": F.sum("quantity"),
    }
    commits = inserted_rows.groupBy(BATCH_ID).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return union_by_name([commits, rollbacks]).select(
        BATCH_ID,
        col("reason").isNull().alias("is_committed"),
        *(zeroifnull(name).alias(name) for name in metrics),
        "reason",
        "detail",
    )
