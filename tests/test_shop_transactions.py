"""Check that parallel order placement matches a sequential reference implementation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import to_multiset, make_df, records
from tillstone.operators import settlement
from tillstone.plans.shop import transactions
from tillstone.plans.shop.queries import rollback_reasons, create_scratch_database
from tillstone.plans.shop.schema import read_incoming_table
from tillstone.sources import files

CLAIM_SCHEMA = """
    turn bigint, kind string, resource bigint, amount bigint, at_least bigint, at_most bigint
"""


def is_day(text):
    try:
        return re.fullmatch(
            r"[1-9]\d{3}-\d\d-\d\d", text, re.ASCII
        ) and date.fromisoformat(text)
    except ValueError:
        return False


# Validation rules for each column, and the columns that get a default value when omitted.
ORDER_RULES = {
    "order_id": lambda _: True,
    "customer_id": lambda _: True,
    "order_date": is_day,
    "status": lambda status: status in ("Pending", "Shipped", "Delivered", "Cancelled"),
    "total_amount": lambda amount: 0 <= amount < 10**10,
}
ITEM_RULES = {
    "item_id": lambda _: True,
    "order_id": lambda _: True,
    "product_id": lambda _: True,
    "quantity": lambda units: 0 < units < 2**31,
    "unit_price": lambda price: 0 < price < 10**8,
    "discount_pct": lambda percent: 0 <= percent <= 100,
}
COLUMNS_WITH_DEFAULTS = {"order_date", "status"}


def is_well_formed(row, rules):
    nullable = {"discount_pct"} | COLUMNS_WITH_DEFAULTS.intersection(row["omitted"])
    return all(
        column in nullable if row[column] is None else is_valid(row[column])
        for column, is_valid in rules.items()
    )


def read_transactions(data_dir):
    batches = defaultdict(lambda: ([], []))
    for table_index, table in enumerate(["incoming_orders", "incoming_order_items"]):
        for row in records(data_dir, table):
            batches[row["batch_id"]][table_index].append(row)
    return dict(sorted(batches.items()))


def place_orders_sequentially(data_dir):
    """Return the outcomes with rollback reasons, and the final order IDs, item IDs and stock."""
    customer_ids = {row["customer_id"] for row in records(data_dir, "shop_customers")}
    order_ids = {row["order_id"] for row in records(data_dir, "shop_orders")}
    item_ids = {row["item_id"] for row in records(data_dir, "shop_order_items")}
    stock = {
        row["product_id"]: row["stock_qty"]
        for row in records(data_dir, "shop_products")
    }

    outcomes = []
    for batch_id, (orders, items) in read_transactions(data_dir).items():
        new_order_ids = {row["order_id"] for row in orders} - order_ids
        new_item_ids = {row["item_id"] for row in items} - item_ids
        demand = Counter()
        for row in items:
            demand[row["product_id"]] += row["quantity"] or 0
        checks = {
            "malformed": all(is_well_formed(row, ORDER_RULES) for row in orders)
            and all(is_well_formed(row, ITEM_RULES) for row in items),
            "orphan": all(row["customer_id"] in customer_ids for row in orders)
            and all(
                row["order_id"] in new_order_ids or row["order_id"] in order_ids
                for row in items
            )
            and demand.keys() <= stock.keys(),
            "duplicate": (len(new_order_ids), len(new_item_ids))
            == (len(orders), len(items)),
            "out_of_stock": all(
                units <= stock.get(product_id, 0)
                for product_id, units in demand.items()
            ),
        }
        if reasons := [reason for reason, passed in checks.items() if not passed]:
            outcomes.append((batch_id, False, 0, 0, 0, reasons[0]))
        else:
            order_ids |= new_order_ids
            item_ids |= new_item_ids
            stock.update(
                {
                    product_id: stock[product_id] - units
                    for product_id, units in demand.items()
                }
            )
            outcomes.append(
                (batch_id, True, len(orders), len(items), demand.total(), None)
            )
    return outcomes, order_ids, item_ids, stock


def place(database, data_dir, **options):
    batch_logs = (
        read_incoming_table(database.spark, data_dir, name)
        for name in ("orders", "order_items")
    )
    return transactions.place_orders(database, *batch_logs, "july", **options)


def assert_matches_sequential_placement(database, actual, data_dir):
    expected, order_ids, item_ids, stock = place_orders_sequentially(data_dir)
    assert to_multiset(actual.drop("detail")) == to_multiset(expected)
    assert all(row.is_committed == (row.detail is None) for row in actual.collect())
    assert to_multiset(database.table("orders").select("order_id")) == to_multiset(
        zip(order_ids)
    )
    assert to_multiset(database.table("order_items").select("item_id")) == to_multiset(
        zip(item_ids)
    )
    assert to_multiset(
        database.table("products").select("product_id", "stock_qty")
    ) == to_multiset(stock.items())


@pytest.mark.parametrize("folder", ["medium_dir", "empty_dir"])
def test_outcomes_and_tables_match_sequential_placement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    database = create_scratch_database(spark, data_dir)
    assert_matches_sequential_placement(database, place(database, data_dir), data_dir)


def test_edge_case_transactions_with_hot_keys_split(spark, odd_dir, as_if_large):
    database = create_scratch_database(spark, odd_dir)
    assert_matches_sequential_placement(database, place(database, odd_dir), odd_dir)


def test_reasons_and_details_are_independent_of_replay_limit(spark, odd_dir):
    results = []
    for limit in (6, 40, 500_000):
        database = create_scratch_database(spark, odd_dir)
        outcomes = place(database, odd_dir, replay_limit=limit)
        assert_matches_sequential_placement(database, outcomes, odd_dir)
        results.append(to_multiset(outcomes))
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_rollbacks_are_counted_by_highest_precedence_reason(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    batches, (outcomes, *_) = read_transactions(data_dir), place_orders_sequentially(
        data_dir
    )
    expected = []
    for precedence, reason in enumerate(
        ["malformed", "orphan", "duplicate", "out_of_stock"], 1
    ):
        failed_batches = [
            batches[outcome[0]] for outcome in outcomes if outcome[-1] == reason
        ]
        row_counts = (
            sum(len(batch[table_index]) for batch in failed_batches)
            for table_index in (0, 1)
        )
        expected.append((reason, precedence, len(failed_batches), *row_counts))
    assert to_multiset(rollback_reasons(spark, data_dir)) == to_multiset(expected)


def test_failed_commit_leaves_database_unchanged_and_retries_are_idempotent(
    spark, odd_dir
):
    def fail_publish(*_):
        raise OSError("stopped")

    database = create_scratch_database(spark, odd_dir)
    before = database.snapshot()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "publish_text", fail_publish)
        place(database, odd_dir)
    assert database.snapshot() == before
    place(database, odd_dir)
    assert_matches_sequential_placement(database, place(database, odd_dir), odd_dir)


def find_violations_sequentially(claims):
    allocated, violations = Counter(), []
    for txn_seq in sorted({claim[0] for claim in claims}):
        txn_claims = [claim for claim in claims if claim[0] == txn_seq]
        failed_claims = [
            claim
            for claim in txn_claims
            if not claim[4] <= allocated[claim[1:3]] <= claim[5]
        ]
        violations += failed_claims
        if not failed_claims:
            allocated.update({claim[1:3]: claim[3] for claim in txn_claims})
    return violations


def make_low_stock_claims():
    rng, claims = Random(3), []
    for txn_seq in range(40):
        for product_id in {0, rng.randrange(4)}:
            units = rng.randint(1, 4)
            claims.append(
                (
                    txn_seq,
                    "stock",
                    product_id,
                    units,
                    0,
                    (45, 12, 9, 30)[product_id] - units,
                )
            )
        requires_existing_row = rng.random() < 0.3
        amount_and_bounds = (0, 1, 1) if requires_existing_row else (1, 0, 0)
        claims.append((txn_seq, "row", 2**62 + rng.randrange(30), *amount_and_bounds))
    return claims


def make_chained_key_claims():
    """Build claims where consecutive transactions share a key, so each depends on the previous."""
    return [
        (txn_seq, "row", txn_seq + offset, 1, 0, 0)
        for txn_seq in range(60)
        for offset in (0, 1)
    ]


@pytest.mark.parametrize(
    ("claims", "replay_limit"),
    [
        (make_low_stock_claims(), 12),
        (make_low_stock_claims(), 1000),
        (make_chained_key_claims(), 60),
        (make_chained_key_claims()[:8], 1),
    ],
    ids=["mostly by bounds", "mostly replayed", "long chain", "no turn fits a replay"],
)
def test_failed_claims_are_independent_of_replay_limit(spark, claims, replay_limit):
    failed_claims = settlement.find_failed_claims(
        make_df(spark, CLAIM_SCHEMA, claims), replay_limit
    )
    assert to_multiset(failed_claims) == to_multiset(
        find_violations_sequentially(claims)
    )


@pytest.mark.parametrize("replay_limit", [16, settlement.REPLAY_LIMIT])
def test_independent_chains_are_replayed_in_parallel(spark, monkeypatch, replay_limit):
    original_replay = settlement._replay
    task_counts = []

    def replay_and_count_tasks(claims):
        outcomes = original_replay(claims)
        task_counts.append(outcomes.select(spark_partition_id()).distinct().count())
        return outcomes

    monkeypatch.setattr(settlement, "_replay", replay_and_count_tasks)
    claims = [
        (12 * txn_seq + chain, f"chain {chain}", *rest)
        for chain in range(12)
        for txn_seq, _, *rest in make_chained_key_claims()[:16]
    ]
    failed_claims = settlement.find_failed_claims(
        make_df(spark, CLAIM_SCHEMA, claims), replay_limit
    )
    assert to_multiset(failed_claims) == to_multiset(
        find_violations_sequentially(claims)
    )
    assert len(task_counts) == 1 and task_counts[0] > 3
