"""Small test tables. All data is synthetic, including names and addresses.

Values are sampled from short lists of edge cases, so that nulls, duplicates, ties, boundary values
and key collisions are common. The malformed CSV records are intentional.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.support import write_parquet
from tillstone.plans.catalog.listings import LISTING_SCHEMA
from tillstone.plans.shop.schema import SPECS
from tillstone.plans.store.extract import EXTRACT_SCHEMA

SCHEMAS = {
    "catalog_raw": LISTING_SCHEMA,
    "catalog_csv": "record_no bigint, file_name string, record_text string",
    "store_raw": f"{EXTRACT_SCHEMA}, loaded_at timestamp_ntz",
    **{f"shop_{name}": spec.ddl for name, spec in SPECS.items()},
    **{f"incoming_{name}": spec.log_ddl for name, spec in SPECS.items()},
}
CSV_HEADER = ",".join(column.split()[0] for column in LISTING_SCHEMA.split(","))

_TEXTS = [
    "",
    " ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    'a "b", c',
    "x\ny",
    "x\r\ny",
    "\\",
    "a/b=%",
]
_STATUSES = ["Pending", "Shipped", "Delivered", "Cancelled"]
_DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 8, 9),
    date(2024, 8, 10),
    date(2024, 8, 25),
    date(2024, 8, 26),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
_DATE_TEXTS = [
    "2025-02-30",
    "2025-7-1",
    "2025-07-01 ",
    "2025-07-01\n",
    "0999-12-31",
    "",
    "soon",
    None,
    "1000-01-01",
    "1582-10-10",
    "9999-12-31",
]


def to_decimals(*amounts: str) -> list[Decimal]:
    return [Decimal(amount).quantize(Decimal("0.01")) for amount in amounts]


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(
        self, values: Sequence, edge_cases: Sequence = (), edge_case_rate: float = 0.03
    ) -> object:
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else values
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Add exact duplicates, and near-duplicates with one value taken from a random row."""
        duplicates = []
        for row in self.random.choices(rows, k=len(rows) // 2):
            col_index = self.random.randrange(len(row))
            duplicates += [
                row,
                (*row[:col_index], self.pick(rows)[col_index], *row[col_index + 1 :]),
            ]
        return self.random.sample(rows + duplicates, len(rows + duplicates))

    def log(
        self, count: int, columns_with_defaults: Mapping[int, str], make_row: Callable
    ) -> list[tuple]:
        """Generate log rows whose entry numbers, batch IDs and timestamps all sort differently."""
        rows = []
        for index, entry_no in enumerate(
            self.random.sample(range(-5, 3 * count), count)
        ):
            batch_id = index * 60 // count - 3
            values = list(make_row(index, batch_id))
            omitted_columns = []
            for col_index, name in columns_with_defaults.items():
                if self.random.random() < 0.3:
                    omitted_columns.append(name)
                    values[col_index] = self.pick([None], [values[col_index]], 0.2)
            hours = self.pick([0, 1, 24, 25, 72])
            received_at = datetime(2025, 7, 1, 23, 59, 59) + timedelta(hours=hours)
            rows.append((entry_no, batch_id, received_at, *values, omitted_columns))
        return rows

    def catalog_raw(self) -> list[tuple]:
        pick = self.pick
        rows = [
            (
                pick([None, 1, 2, 3, 100 + index]),
                pick(["Red Mug", " red mug", "Blue Hat", "", None]),
                pick([None, *_TEXTS]),
                pick(["mugs", "Mugs", "hats", None]),
                pick([None, math.nan, 1.0, 4.0, 4.1, 5.0, 7.0]),
                pick([None, 0, 2**62]),
                pick([None, math.nan, 0.0, -0.0, 10.5]),
                pick([None, math.nan, 0.0, 80.0, 80.01, math.inf]),
                pick([None, math.nan, 9.99, 1e9]),
                pick([None, "Unknown Seller", "", "Kiln & Co"]),
                pick([None, "Not Available", "Unit 1\nMill Yard"]),
                pick([None, "No Variations", '[{"size":"M"}]']),
                pick([None, "No Review", "fine", "long " * 8000]),
                pick([None, "a.mp4", "b.mp4"]),
            )
            for index in range(80)
        ]
        return self.with_copies(rows)

    def catalog_csv(self) -> list[tuple]:
        null_markers = ["", "NA", "#N/A", "null", "-1.#QNAN"]
        integers = (
            ["7", "-0", "007", str(2**63 - 1), *null_markers],
            ["7.0", str(2**63), "+7", "7\n"],
        )
        floats = (
            ["40", "40.00", "-2.5", "12345678.25", "0.0001", *null_markers],
            ["1e3", ".5", " 4", "x"],
        )
        texts = (
            [*_TEXTS, " NA ", "none", '"', "#1", "long " * 8000, *null_markers],
            [],
        )
        columns = [
            integers,
            *[texts] * 3,
            (floats[0], []),
            (integers[0], []),
            *[floats] * 3,
        ]
        columns += [*[texts] * 4, (null_markers, [])]

        def encode_field(field: str) -> str:
            needs_quotes = (
                any(char in field for char in '",\r\n') or self.random.random() < 0.2
            )
            return '"' + field.replace('"', '""') + '"' if needs_quotes else field

        rows = self.with_copies(
            [tuple(self.pick(*choices) for choices in columns) for _ in range(60)]
        )
        rows += [rows[0][:13], (*rows[1], ""), rows[2][:2], ("",) * 14, ("stray",)]
        texts = [CSV_HEADER, *(",".join(map(encode_field, row)) for row in rows)]
        texts.insert(50, CSV_HEADER)
        return [
            (3 * index, f"{index >= 50}.csv", text) for index, text in enumerate(texts)
        ]

    def store_raw(self) -> list[tuple]:
        pick = self.pick
        amounts = [10.0, 10.0, 10.001, 10.004, 10.005, -10.005, 0.0, 250.25, 1.00005]
        rows = []
        for index in range(260):
            customer_id = pick(
                [None, "walk-in", "walk-in", *(f"c{pick(range(90))}" for _ in "123")]
            )
            rows.append(
                (
                    pick([index], [None, 1], 0.2),
                    pick([f"o{index // 3}", f"{customer_id}-o"], [None, ""], 0.1),
                    pick(
                        [
                            None,
                            date(2023, 3, 1),
                            date(2024, 6, 30),
                            date(2024, 7, 1),
                            *_DAYS,
                        ]
                    ),
                    pick([None, *_DAYS]),
                    pick([None, "Ground"]),
                    customer_id,
                    pick(
                        [f"Name {customer_id}"],
                        [None, "", " ", "Émile", " émile ", "Ada"],
                        0.4,
                    ),
                    pick([None, "Household", "Business"]),
                    pick(["Testland"], [None]),
                    pick([None, "Aville", "aville", "Btown", "Cburg", "Dport"]),
                    pick(["North"], [None]),
                    pick([None, 1, 2, 3]),
                    pick([None, "Isles", "Plains", ""]),
                    pick([None, *(f"p{product}" for product in range(30))]),
                    pick([None, "Pens", "pens", "Tea"]),
                    pick(["Plain"], [None]),
                    pick(["Thing"], [None, "thing"], 0.2),
                    pick(amounts, [None, math.nan, math.inf, -math.inf, 1e14], 0.2),
                    pick([None, 1, 2]),
                    pick([None, 0.0, math.nan]),
                    pick([None, 1.5, -1.5]),
                    pick(
                        [None, datetime(2024, 6, 30, 23, 59, 59), datetime(2024, 7, 1)]
                    ),
                )
            )
        return self.with_copies(rows)

    def stored(self) -> dict[str, list[tuple]]:
        pick = self.pick
        prices = to_decimals("999.99", "1000", "2000", "2000.01", "3000", "3000.01")
        customers = [
            (
                customer_id,
                pick(["Ada", "Émile"]),
                pick(["Lind", ""]),
                pick([f"É{customer_id}@example.test"], ["shared@example.test"], 0.2),
                pick(_TEXTS),
                pick(["Maharashtra", "Maharashtra", "maharashtra", "Maharashtra ", ""]),
                pick(_DAYS),
                pick([None, True, False]),
            )
            for customer_id in range(30)
        ]
        categories = [
            "Electronics",
            "Electronics",
            "ELECTRONICS",
            "Electronics ",
            "",
            "a/b=%",
        ]
        products = [
            (
                product_id,
                pick(["Kite", "Lamp"]),
                pick(categories),
                "Acme",
                pick(prices),
                stock,
            )
            for product_id, stock in enumerate(
                [40, 12, 9, 6, 0, -1, 2**31 - 1, *range(3, 16)]
            )
        ]
        orders = [
            (
                order_id,
                pick([0, 0, 99, *range(12)]),
                pick(_DAYS),
                pick(_STATUSES, [""]),
                pick(prices),
            )
            for order_id in range(60)
        ]
        items = [
            (
                item_id,
                pick([0, *range(63)]),
                pick([0, 0, 1, 2, 99]),
                1,
                pick(prices),
                None,
            )
            for item_id in range(90)
        ]
        tables = zip(SPECS, [customers, products, orders, items])
        return {f"shop_{name}": rows for name, rows in tables}

    def incoming(self) -> dict[str, list[tuple]]:
        pick = self.pick
        prices = (
            to_decimals("0.01", "99999999.99"),
            [None, *to_decimals("0", "-50", "100000000")],
        )

        def pick_text(max_length: int) -> object:
            return pick(
                ["Ada", "", "\N{GRINNING FACE}" * max_length],
                [None, "x" * max_length + " "],
                0.02,
            )

        def pick_id(index: int) -> object:
            return pick(
                [1000 + index], [None, 1, 999 + index, 997 + index, 995 + index], 0.15
            )

        def make_customer(index: int, _: int) -> tuple:
            edge_case_emails = [
                None,
                "é1@EXAMPLE.test",
                "shared@example.test",
                "none@example.test",
            ]
            email = pick(
                [f"n{index}@example.test"],
                [*edge_case_emails, f"N{index - 3}@example.test"],
                0.2,
            )
            date_text = pick(["2024-02-29"], _DATE_TEXTS, 0.15)
            return (
                pick_id(index),
                pick_text(50),
                pick_text(50),
                email,
                pick_text(50),
                pick_text(50),
                date_text,
                None,
            )

        def make_product(index: int, _: int) -> tuple:
            stock = pick([0, 5, 2**31 - 1], [None, -1, 2**31], 0.06)
            product_id = pick([pick_id(index)], range(8), 0.1)
            return (
                product_id,
                pick_text(100),
                pick_text(50),
                pick_text(50),
                pick(*prices, 0.06),
                stock,
            )

        def make_order(index: int, _: int) -> tuple:
            return (
                pick_id(index),
                pick([0, 0, *range(9)], [None, 99, 1001, 1002, 1003], 0.08),
                pick(["2025-07-01"], _DATE_TEXTS, 0.06),
                pick(_STATUSES, [None, "pending", "Pending ", "x" * 21]),
                pick(
                    to_decimals("0", "9999999999.99"),
                    [None, *to_decimals("-0.01", "10000000000")],
                ),
            )

        def make_order_item(index: int, batch_id: int) -> tuple:
            order_id = 1003 + batch_id
            return (
                pick([1000 + index], [pick_id(index)], 0.4),
                pick(
                    [order_id],
                    [None, 0, order_id - 1, order_id - 2, order_id - 3, order_id + 1],
                    0.25,
                ),
                pick([0, 0, 0, 1, 2, 3, 6], [None, 4, 5, 99, 1001]),
                pick([1, 1, 2, 5], [None, 0, 2**31, 2**63 - 1]),
                pick(*prices, 0.02),
                pick(
                    [None, *to_decimals("0", "100")],
                    to_decimals("-0.01", "100.01", "1000"),
                ),
            )

        return {
            "incoming_customers": self.log(110, {7: "is_premium"}, make_customer),
            "incoming_products": self.log(110, {5: "stock_qty"}, make_product),
            "incoming_orders": self.log(60, {2: "order_date", 3: "status"}, make_order),
            "incoming_order_items": self.log(130, {5: "discount_pct"}, make_order_item),
        }


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "catalog_raw": generator.catalog_raw(),
        "catalog_csv": generator.catalog_csv(),
        "store_raw": generator.store_raw(),
        **generator.stored(),
        **generator.incoming(),
    }


def write(output_dir: Path, tables: Mapping[str, list]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)
