"""Test reports and checks against hand-computed results. All personal data is fictional."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import odd_tables
from tests.support import to_multiset
from tillstone.plans.catalog import queries as catalog
from tillstone.plans.shop import queries as shop
from tillstone.plans.store import queries as store

ADA = (
    1,
    "Ada",
    "Oak",
    "ada@example.test",
    "Aville",
    "Maharashtra",
    date(2024, 1, 1),
    True,
)
BO = (
    2,
    "Bo",
    "Elm",
    "bo@example.test",
    "Aville",
    "maharashtra",
    date(2024, 12, 31),
    None,
)
CY = (
    3,
    "Cy",
    "Ash",
    "cy@example.test",
    "Beeton",
    "Maharashtra",
    date(2023, 12, 31),
    False,
)

RADIO = (11, "Radio", "Electronics", "Acme", Decimal("2000.00"), 5)
LAMP = (12, "Lamp", "Electronics", "Acme", Decimal("2000.01"), 0)
KITE = (13, "Kite", "Toys", "Acme", Decimal("999.99"), 2)
SLED = (14, "Sled", "Toys", "Acme", Decimal("3000.01"), 1)

EARLY_ORDER = (21, 1, date(2024, 8, 9), "Delivered", Decimal("10.50"))
FIRST_DAY_ORDER = (22, 1, date(2024, 8, 10), "Delivered", Decimal("20.25"))
CANCELLED_ORDER = (23, 2, date(2024, 8, 15), "Cancelled", Decimal("99.00"))
LAST_DAY_ORDER = (24, 9, date(2024, 8, 25), "Pending", Decimal("1.00"))

ITEMS = [
    (31, 21, 13, 1, Decimal("0.05"), Decimal("50.00")),
    (32, 22, 14, 3, Decimal("2.00"), None),
    (33, 22, 13, 1, Decimal("1.00"), Decimal("100.00")),
    (34, 24, 11, 2, Decimal("5.00"), Decimal("12.50")),
    (35, 29, 11, 1, Decimal("7.00"), Decimal("0.00")),
]

NOON, ONE = datetime(2025, 7, 1, 12), Decimal(1)
LOGS = {
    "incoming_customers": [
        (
            1,
            1,
            NOON,
            4,
            "Di",
            "Fir",
            "ADA@example.test",
            "Aville",
            "North",
            "2025-07-01",
            None,
            [],
        ),
        (
            2,
            2,
            NOON,
            3,
            None,
            "Yew",
            "ed@example.test",
            "Aville",
            "North",
            "2025-02-30",
            None,
            [],
        ),
    ],
    "incoming_products": [
        (1, 1, NOON, 15, "Top", "Toys", "Acme", Decimal(0), None, ["stock_qty"]),
        (2, 1, NOON, 15, "Top", "Toys", "A" * 51, ONE, None, []),
    ],
    "incoming_orders": [
        (1, 1, NOON, 25, 1, None, None, ONE, ["order_date", "status"]),
        (2, 2, NOON, 26, 2, "2025-07-01", "Pending", ONE, []),
        (3, 3, NOON, 27, 8, "2025-07-01", "Lost", ONE, []),
        (4, 5, NOON, 25, 3, "2025-07-01", "Pending", ONE, []),
    ],
    "incoming_order_items": [
        (1, 1, NOON, 36, 25, 13, 2, ONE, None, []),
        (2, 2, NOON, 37, 26, 13, 1, ONE, None, []),
        (3, 4, NOON, 31, 26, 14, 2, ONE, None, []),
    ],
}

MUG = {"product_id": 1, "title": "Mug"}
LISTINGS = [
    MUG,
    MUG,
    {**MUG, "videos": "clip"},
    {**MUG, "discount": 0.0},
    {**MUG, "title": "mug"},
    {"product_id": 2, "title": "Cup"},
]

LINE = {
    "row_id": 1,
    "customer_id": "c",
    "customer_name": "Cy",
    "city": "A",
    "product_id": "p",
}
EXTRACT = [
    {**LINE, "sales": 10.0, "loaded_at": datetime(2024, 1, 1)},
    {**LINE, "sales": 10.0, "loaded_at": datetime(2024, 1, 2), "city": "B"},
    {**LINE, "sales": 4.0, "loaded_at": datetime(2024, 1, 3)},
    {**LINE, "row_id": 2, "sales": 1.0, "customer_name": "CY"},
]

AUGUST = date(2024, 8, 1)
EXPECTED = {
    shop.all_customers: [ADA, BO, CY],
    shop.customer_names: [
        ("Ada", "Oak", "Aville"),
        ("Bo", "Elm", "Aville"),
        ("Cy", "Ash", "Beeton"),
    ],
    shop.joined_in_year: [ADA, BO],
    shop.state_cohort: [ADA],
    shop.categories: [("Electronics",), ("Toys",)],
    shop.costly_products: [LAMP],
    shop.price_tiers: [
        ("Radio", Decimal("2000.00"), "Mid-Range"),
        ("Lamp", Decimal("2000.01"), "Mid-Range"),
        ("Kite", Decimal("999.99"), "Budget"),
        ("Sled", Decimal("3000.01"), "Premium"),
    ],
    shop.average_price: [("Electronics", Decimal("2000.01")), ("Toys", 2000)],
    shop.costly_categories: [("Electronics", Decimal("2000.01"))],
    shop.price_range: [
        ("Electronics", Decimal("2000.01"), 2000),
        ("Toys", Decimal("3000.01"), Decimal("999.99")),
    ],
    shop.delivered_orders: [EARLY_ORDER, FIRST_DAY_ORDER],
    shop.orders_since: [FIRST_DAY_ORDER, CANCELLED_ORDER, LAST_DAY_ORDER],
    shop.live_orders: [FIRST_DAY_ORDER, LAST_DAY_ORDER],
    shop.order_count: [(4,)],
    shop.delivered_revenue: [(Decimal("30.75"),)],
    shop.status_summary: [
        ("Cancelled", 1, 99),
        ("Delivered", 2, 30.75),
        ("Pending", 1, 1),
    ],
    shop.delivery_split: [(2, 2)],
    shop.order_customers: [
        (21, date(2024, 8, 9), "Ada", "Oak", 10.5),
        (22, date(2024, 8, 10), "Ada", "Oak", 20.25),
        (23, date(2024, 8, 15), "Bo", "Elm", 99),
    ],
    shop.customer_orders: [
        (1, "Ada", "Oak", 21, date(2024, 8, 9)),
        (1, "Ada", "Oak", 22, date(2024, 8, 10)),
        (2, "Bo", "Elm", 23, date(2024, 8, 15)),
        (3, "Cy", "Ash", None, None),
    ],
    shop.item_details: [
        (21, "Kite", 1, Decimal("0.05"), 50),
        (22, "Sled", 3, 2, None),
        (22, "Kite", 1, 1, 100),
        (24, "Radio", 2, 5, 12.5),
    ],
    shop.sales_mart: [
        (
            AUGUST,
            "Maharashtra",
            "Toys",
            "Delivered",
            3,
            2,
            5,
            Decimal("7.05"),
            Decimal("6.03"),
        ),
        (AUGUST, None, "Electronics", "Pending", 1, 1, 2, 10, Decimal("8.75")),
        (None, None, "Electronics", None, 1, 1, 1, 7, 7),
    ],
    shop.check_required: [
        ("customers", 2, "first_name", 3),
        ("products", 2, "stock_qty", 15),
    ],
    shop.check_types: [("customers", 2, "join_date", 3), ("products", 2, "brand", 15)],
    shop.check_values: [("products", 1, "unit_price", 15), ("orders", 3, "status", 27)],
    shop.check_primary_keys: [
        ("customers", 2, 3, "stored", 1),
        ("products", 1, 15, "repeated", 2),
        ("products", 2, 15, "repeated", 2),
        ("orders", 1, 25, "repeated", 2),
        ("orders", 4, 25, "repeated", 2),
        ("order_items", 3, 31, "stored", 1),
    ],
    shop.check_unique_email: [(1, 4, "ADA@example.test", 1, 0)],
    shop.check_foreign_keys: [("orders", 3, "customer_id", 27, 8)],
    shop.transaction_precheck: [
        (1, 0, 0, 0, True),
        (2, 0, 0, 0, True),
        (3, 1, 0, 0, False),
        (4, 0, 1, 1, False),
        (5, 0, 0, 0, True),
    ],
    # Transaction 1 exhausts the kite stock, so 2 rolls back and leaves 4 without a parent order.
    shop.rollback_reasons: [
        ("malformed", 1, 1, 1, 0),
        ("orphan", 2, 1, 0, 1),
        ("duplicate", 3, 1, 1, 0),
        ("out_of_stock", 4, 1, 1, 1),
    ],
    catalog.duplicate_report: [(1, 5, 4, 2)],
    store.fan_out_audit: [("customers", "c", 3, 2, 3, 6)],
    store.corrected_lines: [(1, 2, 10.0)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tables = {
        "shop_customers": [ADA, BO, CY],
        "shop_products": [RADIO, LAMP, KITE, SLED],
        "shop_orders": [EARLY_ORDER, FIRST_DAY_ORDER, CANCELLED_ORDER, LAST_DAY_ORDER],
        "shop_order_items": ITEMS,
        "catalog_raw": LISTINGS,
        "store_raw": EXTRACT,
    }
    return odd_tables.write(tmp_path_factory.mktemp("worked"), tables | LOGS)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, data_dir, query):
    assert to_multiset(query(spark, data_dir)) == to_multiset(EXPECTED[query])


def test_check_summary_counts_failing_rows_per_rule_type(spark, data_dir):
    assert to_multiset(
        shop.check_summary(spark, data_dir).filter("rows_failing > 0")
    ) == to_multiset(
        [
            *(
                ("customers", kind, 2, 1)
                for kind in ("required", "type", "primary_key", "unique")
            ),
            *(("products", kind, 2, 1) for kind in ("required", "type", "value")),
            ("products", "primary_key", 2, 2),
            ("orders", "value", 4, 1),
            ("orders", "primary_key", 4, 2),
            ("orders", "foreign_key", 4, 1),
            ("order_items", "primary_key", 3, 1),
        ]
    )
