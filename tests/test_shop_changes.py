"""Tests for the database changes made by the shop jobs. All people and addresses are fictional."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error

from tests.support import assert_matches_sql, to_multiset, records, fetch_sql_rows
from tillstone.plans.shop import loading, products, sql, transactions
from tillstone.plans.shop.queries import create_scratch_database
from tillstone.plans.shop.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SPECS,
    read_incoming_table,
    read_stored,
)
from tillstone.sources.database import Database, IdempotencyKey
from tillstone.sources.scratch import unique_name

NEW_CUSTOMER = {
    "customer_id": 500,
    "first_name": "Noor",
    "last_name": "Vale",
    "email": "noor@example.test",
    "city": "Aville",
    "state": "North",
    "join_date": date(2025, 7, 1),
}
NEW_PRODUCT = {
    "product_id": 500,
    "product_name": "Kite",
    "category": "Toys",
    "brand": "Acme",
}
NEW_ORDER = {"order_id": 500, "customer_id": 1, "total_amount": 20}
ORDER_WITH_NULL_STATUS = {**NEW_ORDER, "order_id": 501, "status": None}


@pytest.fixture
def database(spark, odd_dir):
    return create_scratch_database(spark, odd_dir)


def get_stock_by_product(database):
    return dict(database.table("products").select("product_id", "stock_qty").collect())


@pytest.mark.parametrize(
    ("spec", "rows", "broken"),
    [
        (PRODUCTS, [{**NEW_PRODUCT, "unit_price": -50}], ("value", "unit_price")),
        (ORDERS, [{**NEW_ORDER, "customer_id": 999}], ("foreign_key", "customer_id")),
        (ORDERS, [NEW_ORDER, ORDER_WITH_NULL_STATUS], ("required", "status")),
        (
            CUSTOMERS,
            [{**NEW_CUSTOMER, "email": "SHARED@example.test"}],
            ("unique", "email"),
        ),
    ],
    ids=[
        "negative price",
        "unknown customer",
        "null is not omitted",
        "email in other case",
    ],
)
def test_invalid_batch_is_rejected_and_violation_is_recorded(
    spark, database, spec, rows, broken
):
    before = to_multiset(database.table(spec.name))
    verdicts = loading.append_batches(
        database, spec, loading.create_batch_log(spark, spec, rows), "insert"
    )
    assert to_multiset(verdicts) == to_multiset([(0, len(rows), 1, "invalid")])
    assert to_multiset(database.table(spec.name)) == before
    violations = database.table(f"{spec.name}_violations")
    assert to_multiset(violations.select("rule_kind", "column_name")) == to_multiset(
        [broken]
    )


def test_valid_batch_append_applies_defaults_and_is_idempotent(spark, database):
    batch_log = loading.create_batch_log(spark, CUSTOMERS, [NEW_CUSTOMER])
    for _ in range(2):
        verdicts = loading.append_batches(database, CUSTOMERS, batch_log, "insert")
        assert to_multiset(verdicts) == to_multiset([(0, 1, 0, "appended")])
    inserted = database.table("customers").filter("customer_id = 500")
    assert to_multiset(inserted) == to_multiset([(*NEW_CUSTOMER.values(), False)])


def test_placing_order_sets_order_date_and_decrements_stock(spark, database):
    base_item = {"order_id": 500, "quantity": 2, "unit_price": 5}
    item_rows = [
        {**base_item, "item_id": 500 + n, "product_id": product_id}
        for n, product_id in enumerate([0, 0, 1])
    ]
    orders = loading.create_batch_log(
        spark, ORDERS, [NEW_ORDER], received_at=datetime(2025, 7, 4, 23, 30)
    )
    items = loading.create_batch_log(spark, ORDER_ITEMS, item_rows)
    before = get_stock_by_product(database)

    outcome = transactions.place_orders(database, orders, items, "order")

    assert to_multiset(outcome) == to_multiset([(0, True, 1, 3, 6, None, None)])
    assert get_stock_by_product(database) == {
        **before,
        0: before[0] - 4,
        1: before[1] - 2,
    }
    placed_order = database.table("orders").filter("order_id = 500")
    assert to_multiset(placed_order) == to_multiset(
        [(500, 1, date(2025, 7, 4), "Pending", Decimal(20))]
    )


def test_interrupted_load_resumes_without_duplicates(spark, odd_dir, tmp_path):
    database = Database.named(spark, unique_name("shop"), str(tmp_path))
    stored_tables = {name: read_stored(spark, odd_dir, name) for name in SPECS}
    batch_logs = {name: read_incoming_table(spark, odd_dir, name) for name in SPECS}
    failing_log = batch_logs["order_items"].filter(raise_error("stopped").isNull())
    with pytest.raises(PySparkException, match="stopped"):
        loading.load_database(
            database, stored_tables, {**batch_logs, "order_items": failing_log}, "first"
        )

    verdicts = loading.load_database(database, stored_tables, batch_logs, "first")

    expected = fetch_sql_rows(odd_dir, sql.DATABASE_LOAD)
    assert to_multiset(verdicts) == to_multiset(expected)
    for name, spec in SPECS.items():
        key, table = spec.primary_key.name, spark.table(f"{database.namespace}.{name}")
        table_verdicts = [row[1:] for row in expected if row[0] == name]
        expected_ids = [row[key] for row in records(odd_dir, f"shop_{name}")]
        expected_ids += [
            row_key for _, row_key, verdict in table_verdicts if verdict == "accepted"
        ]
        assert table.schema == spec.schema
        assert to_multiset(table.select(key)) == to_multiset(zip(expected_ids))
        quarantine = database.table(f"{name}_quarantine").select(
            "entry_no", key, "verdict"
        )
        assert to_multiset(quarantine) == to_multiset(
            row for row in table_verdicts if row[2] != "accepted"
        )


def load_with_incoming_product(spark, data_dir, database, product_id, price):
    database.create_tables({"products": PRODUCTS.schema})
    product = {**NEW_PRODUCT, "product_id": product_id, "unit_price": price}
    loading.append_batches(
        database, PRODUCTS, loading.create_batch_log(spark, PRODUCTS, [product]), "kite"
    )
    stored_tables = {name: read_stored(spark, data_dir, name) for name in SPECS}
    batch_logs = {name: read_incoming_table(spark, data_dir, name) for name in SPECS}
    return loading.load_database(database, stored_tables, batch_logs, "opening")


@pytest.mark.parametrize("price", [-50, 50], ids=["refused", "accepted"])
def test_load_after_insert_keeps_all_stored_rows(spark, small_dir, tmp_path, price):
    database = Database(spark, str(tmp_path))
    expected = fetch_sql_rows(small_dir, sql.DATABASE_LOAD)
    expected_ids = [
        row["product_id"] for row in records(small_dir, "shop_products")
    ] + [-7] * (price > 0)
    expected_ids += [
        row[2] for row in expected if (row[0], row[3]) == ("products", "accepted")
    ]
    for _ in range(2):
        assert to_multiset(
            load_with_incoming_product(spark, small_dir, database, -7, price)
        ) == to_multiset(expected)
        assert to_multiset(
            database.table("products").select("product_id")
        ) == to_multiset(zip(expected_ids))


def test_primary_key_conflict_with_stored_row_aborts_load(spark, small_dir, tmp_path):
    database = Database(spark, str(tmp_path))
    existing_id = records(small_dir, "shop_products")[0]["product_id"]
    with pytest.raises(ValueError, match=f"another row with product_id {existing_id}"):
        load_with_incoming_product(spark, small_dir, database, existing_id, 50)
    assert (
        database.table("products").count(),
        database.table("customers").count(),
    ) == (1, 0)


def test_load_stored_skips_already_attached_rows(spark, odd_dir, database):
    stored_customers = read_stored(spark, odd_dir, "customers")
    loaded = loading.load_stored(database, {"customers": stored_customers})
    assert to_multiset(loaded.table("customers")) == to_multiset(stored_customers)


def test_reduce_stock_is_idempotent(spark, odd_dir, database):
    for _ in range(2):
        changes = products.reduce_stock(
            database, read_incoming_table(spark, odd_dir, "order_items"), "july"
        )
        assert_matches_sql(changes, odd_dir, sql.REDUCE_STOCK)
    assert get_stock_by_product(database) == dict(
        changes.select("product_id", "stock_after").collect()
    )


def test_update_products_is_idempotent(database):
    before = get_stock_by_product(database)
    stock_decrement = {"stock_qty": col("stock_qty") - 1}
    for _ in range(2):
        products.update_products(
            database, col("product_id") == 0, stock_decrement, "breakage"
        )
    assert get_stock_by_product(database) == {**before, 0: before[0] - 1}


def test_different_jobs_can_share_a_run_id(spark, database):
    order = {**NEW_ORDER, "customer_id": NEW_CUSTOMER["customer_id"]}
    for spec, row in [(CUSTOMERS, NEW_CUSTOMER), (ORDERS, order)]:
        batch_log = loading.create_batch_log(spark, spec, [row])
        assert (
            loading.append_batches(database, spec, batch_log, "july").first().verdict
            == "appended"
        )


def test_update_violating_constraint_leaves_products_unchanged(database):
    before = get_stock_by_product(database)
    with pytest.raises(PySparkException, match="is no valid stock_qty for product"):
        products.update_products(
            database, lit(True), {"stock_qty": expr("stock_qty - 7")}, "x"
        )
    assert get_stock_by_product(database) == before


@pytest.mark.parametrize("price", ["0.004", "4e-3", "'0.004'", "1e9", "NULL"])
def test_price_is_validated_after_cast_to_column_type(database, price):
    before = to_multiset(database.table("products"))
    with pytest.raises(PySparkException, match="is no valid unit_price for product"):
        products.update_products(database, lit(True), {"unit_price": expr(price)}, "x")
    assert to_multiset(database.table("products")) == before


def test_price_that_rounds_up_to_one_cent_is_valid(database):
    updated = products.update_products(
        database, lit(True), {"unit_price": expr("0.005")}, "x"
    )
    assert {row.unit_price for row in updated.collect()} == {Decimal("0.01")}


def test_upserting_same_feed_again_leaves_products_unchanged(spark, odd_dir, database):
    feed = read_incoming_table(spark, odd_dir, "products")
    first_result = to_multiset(
        products.upsert_products(database, feed, "monday").drop("merge_action")
    )
    assert (
        to_multiset(
            products.upsert_products(database, feed, "tuesday").drop("merge_action")
        )
        == first_result
    )
    first_run_key = IdempotencyKey("upsert_products", "monday")
    quarantine = database.snapshot().rows_of(first_run_key, "products_quarantine")
    malformed_sql = (
        f"{sql.WITH_VALIDATED} SELECT entry_no FROM new_products WHERE malformed"
    )
    assert_matches_sql(quarantine.select("entry_no"), odd_dir, malformed_sql)
