"""What the shop queries return, stated in DuckDB SQL. The tests compare the two.

Placing orders has no statement here: its tests replay the transactions one by one instead.
"""

# Reports

ALL_CUSTOMERS = "SELECT * FROM shop_customers"

CUSTOMER_NAMES = "SELECT first_name, last_name, city FROM shop_customers"

JOINED_IN_YEAR = f"{ALL_CUSTOMERS} WHERE year(join_date) = 2024"

STATE_COHORT = f"{JOINED_IN_YEAR} AND state = 'Maharashtra'"

CATEGORIES = "SELECT DISTINCT category FROM shop_products"

EXPENSIVE_PRODUCTS = (
    "SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)

PRICE_TIERS = """
SELECT product_name, unit_price,
    CASE WHEN unit_price < 1000 THEN 'Budget'
         WHEN unit_price <= 3000 THEN 'Mid-Range'
         ELSE 'Premium' END AS price_tier
FROM shop_products
"""

# DuckDB averages in floating point, so the mean is rounded in whole cents instead.
AVERAGE_PRICE = """
SELECT category,
    (((2 * cents + sign(cents) * n) // (2 * n))::BIGINT * 0.01)::DECIMAL(11, 2) AS average_price
FROM (
    SELECT category, (sum(unit_price) * 100)::HUGEINT AS cents, count(*) AS n
    FROM shop_products GROUP BY category)
"""

EXPENSIVE_CATEGORIES = f"{AVERAGE_PRICE} WHERE cents > 200000 * n"

PRICE_RANGE = """
SELECT category, max(unit_price) AS most_expensive, min(unit_price) AS cheapest
FROM shop_products GROUP BY category
"""

DELIVERED_ORDERS = "SELECT * FROM shop_orders WHERE status = 'Delivered'"

ORDERS_SINCE = "SELECT * FROM shop_orders WHERE order_date >= DATE '2024-08-10'"

ACTIVE_ORDERS = (
    f"{ORDERS_SINCE} AND order_date <= DATE '2024-08-25' AND status <> 'Cancelled'"
)

ORDER_COUNT = "SELECT count(*) AS total_orders FROM shop_orders"

DELIVERED_REVENUE = f"""
SELECT sum(total_amount)::DECIMAL(22, 2) AS total_revenue FROM ({DELIVERED_ORDERS})
"""

STATUS_SUMMARY = """
SELECT status, count(*) AS total_orders, sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM shop_orders GROUP BY status ORDER BY total_revenue DESC
"""

DELIVERY_SPLIT = """
SELECT sum((status = 'Delivered')::INT)::BIGINT AS delivered_orders,
    count(*) - delivered_orders AS not_delivered_orders
FROM shop_orders
"""

ORDER_CUSTOMERS = """
SELECT order_id, order_date, first_name, last_name, total_amount
FROM shop_orders JOIN shop_customers USING (customer_id)
"""

CUSTOMER_ORDERS = """
SELECT customer_id, first_name, last_name, order_id, order_date
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
"""

ITEM_DETAILS = """
SELECT order_id, product_name, quantity, item.unit_price, discount_pct
FROM shop_order_items AS item
JOIN shop_orders USING (order_id)
JOIN shop_products USING (product_id)
"""

INCOMING_ORDER_NAMES = """
SELECT entry_no, order_id, customer_id, total_amount, first_name, last_name
FROM incoming_orders LEFT JOIN shop_customers USING (customer_id)
"""

CUSTOMER_ORDER_MATCH = """
SELECT customer_id, first_name, last_name, entry_no, order_id,
    CASE WHEN entry_no IS NULL THEN 'customers'
         WHEN shop_customers.customer_id IS NULL THEN 'orders'
         ELSE 'both' END AS found_in
FROM shop_customers FULL JOIN incoming_orders USING (customer_id)
"""

_REPORTS = {
    "shop_all_customers": ALL_CUSTOMERS,
    "shop_customer_names": CUSTOMER_NAMES,
    "shop_categories": CATEGORIES,
    "shop_delivered_orders": DELIVERED_ORDERS,
    "shop_costly_products": EXPENSIVE_PRODUCTS,
    "shop_state_cohort": STATE_COHORT,
    "shop_live_orders": ACTIVE_ORDERS,
    "shop_orders_since": ORDERS_SINCE,
    "shop_joined_in_year": JOINED_IN_YEAR,
    "shop_price_tiers": PRICE_TIERS,
    "shop_order_count": ORDER_COUNT,
    "shop_delivered_revenue": DELIVERED_REVENUE,
    "shop_average_price": AVERAGE_PRICE,
    "shop_status_summary": STATUS_SUMMARY,
    "shop_price_range": PRICE_RANGE,
    "shop_costly_categories": EXPENSIVE_CATEGORIES,
    "shop_delivery_split": DELIVERY_SPLIT,
    "shop_order_customers": ORDER_CUSTOMERS,
    "shop_customer_orders": CUSTOMER_ORDERS,
    "shop_item_details": ITEM_DETAILS,
}

REPORT_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({report})"
    for name, report in _REPORTS.items()
)

_LOOKUPS = {
    "city": "customers",
    "state": "customers",
    "category": "products",
    "status": "orders",
    "order_date": "orders",
}

LOOKUP_LAYOUT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {name}::VARCHAR AS lookup_value,
        count(*) AS row_count
    FROM shop_{table} GROUP BY {name}
    """ for name, table in _LOOKUPS.items())

# Rules


def _is_date(name: str) -> str:
    has_form = (
        f"regexp_full_match({name}::VARCHAR, '[1-9][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}')"
    )
    return f"{name} IS NULL OR {has_form} AND try_cast({name} AS DATE) IS NOT NULL"


_PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}
_DEFAULTS = {
    "customers": {"is_premium": "false"},
    "products": {"stock_qty": "0"},
    "orders": {
        "order_date": "strftime(received_at, '%Y-%m-%d')",
        "status": "'Pending'",
    },
    "order_items": {"discount_pct": "0"},
}
_REQUIRED_COLUMNS = {
    "customers": "customer_id first_name last_name email city state join_date",
    "products": "product_id product_name category brand unit_price stock_qty",
    "orders": "order_id customer_id order_date status total_amount",
    "order_items": "item_id order_id product_id quantity unit_price",
}
# Table, kind of rule, column, and the condition that must not be false.
_VALIDATION_RULES = [
    *(
        (table, "required", name, f"{name} IS NOT NULL")
        for table, names in _REQUIRED_COLUMNS.items()
        for name in names.split()
    ),
    ("customers", "type", "first_name", "length(first_name) <= 50"),
    ("customers", "type", "last_name", "length(last_name) <= 50"),
    ("customers", "type", "email", "length(email) <= 100"),
    ("customers", "type", "city", "length(city) <= 50"),
    ("customers", "type", "state", "length(state) <= 50"),
    ("customers", "type", "join_date", _is_date("join_date")),
    ("products", "type", "product_name", "length(product_name) <= 100"),
    ("products", "type", "category", "length(category) <= 50"),
    ("products", "type", "brand", "length(brand) <= 50"),
    ("products", "type", "unit_price", "abs(unit_price) < 100000000"),
    ("products", "type", "stock_qty", "stock_qty BETWEEN -2147483648 AND 2147483647"),
    ("products", "value", "unit_price", "unit_price > 0"),
    ("products", "value", "stock_qty", "stock_qty >= 0"),
    ("orders", "type", "order_date", _is_date("order_date")),
    ("orders", "type", "status", "length(status) <= 20"),
    ("orders", "type", "total_amount", "abs(total_amount) < 10000000000"),
    (
        "orders",
        "value",
        "status",
        "status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')",
    ),
    ("orders", "value", "total_amount", "total_amount >= 0"),
    ("order_items", "type", "quantity", "quantity BETWEEN -2147483648 AND 2147483647"),
    ("order_items", "type", "unit_price", "abs(unit_price) < 100000000"),
    ("order_items", "type", "discount_pct", "abs(discount_pct) < 1000"),
    ("order_items", "value", "quantity", "quantity > 0"),
    ("order_items", "value", "unit_price", "unit_price > 0"),
    ("order_items", "value", "discount_pct", "discount_pct BETWEEN 0 AND 100"),
]
# Child table, column and parent table.
_FOREIGN_KEYS = [
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
]


def _build_validation_cte(table: str) -> str:
    """``new_<table>``: the log after defaults, with ``row_key``, ``faults`` and ``malformed``."""
    defaults = ", ".join(
        f"coalesce({name}, CASE WHEN list_contains(omitted, '{name}') THEN {value} END) AS {name}"
        for name, value in _DEFAULTS[table].items()
    )
    faults = ", ".join(
        f"CASE WHEN NOT ({holds}) THEN {{rule_kind: '{kind}', column_name: '{name}'}} END"
        for rule_table, kind, name, holds in _VALIDATION_RULES
        if rule_table == table
    )
    return f"""new_{table} AS (
        SELECT *, '{table}' AS table_name, {_PRIMARY_KEYS[table]} AS row_key,
            [fault FOR fault IN [{faults}] IF fault IS NOT NULL] AS faults,
            len(faults) > 0 AS malformed
        FROM (SELECT * REPLACE ({defaults}) FROM incoming_{table}))"""


def _key_exists_in(key: str, rows: str) -> str:
    return f"({key} IN (SELECT {key} FROM {rows})) IS TRUE"


def _is_duplicate_key(key: str, table: str) -> str:
    """Whether a row's key is stored or on another row of its batch."""
    return f"{_key_exists_in(key, f'shop_{table}')} OR count({key}) OVER (PARTITION BY batch_id, {key}) > 1"


WITH_VALIDATED = "WITH " + ", ".join(map(_build_validation_cte, _PRIMARY_KEYS))

# Checks

ORDERS_WITH_DEFAULTS = f"""{WITH_VALIDATED}
SELECT entry_no, order_id, customer_id,
    CASE WHEN {_is_date("order_date")} THEN try_cast(order_date AS DATE) END AS order_date,
    status, try_cast(total_amount AS DECIMAL(12, 2)) AS total_amount
FROM new_orders
"""

_VIOLATIONS = WITH_VALIDATED + " UNION ALL ".join(
    f"SELECT table_name, entry_no, row_key, unnest(faults, recursive := true) FROM new_{table}"
    for table in _PRIMARY_KEYS
)
_INVALID_CELLS = (
    f"SELECT table_name, entry_no, column_name, row_key FROM ({_VIOLATIONS})"
)

CHECK_REQUIRED = f"{_INVALID_CELLS} WHERE rule_kind = 'required'"

CHECK_TYPES = f"{_INVALID_CELLS} WHERE rule_kind = 'type'"

CHECK_VALUES = f"{_INVALID_CELLS} WHERE rule_kind = 'value'"

CHECK_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, entry_no, {key} AS row_key,
        CASE WHEN {key} IS NULL THEN 'missing'
             WHEN is_stored THEN 'stored'
             ELSE 'repeated' END AS problem,
        nullif(holders, 0) AS copies
    FROM (
        SELECT *, {_key_exists_in(key, f"shop_{table}")} AS is_stored,
            count({key}) OVER (PARTITION BY {key}) AS holders
        FROM incoming_{table})
    WHERE is_stored OR holders <> 1
    """ for table, key in _PRIMARY_KEYS.items())

CHECK_UNIQUE_EMAIL = """
SELECT * FROM (
    SELECT entry_no, customer_id, email,
        (SELECT count(*) FROM shop_customers AS known
         WHERE lower(known.email) = lower(offered.email)) AS stored_matches,
        count(*) OVER (PARTITION BY lower(email)) - 1 AS incoming_matches
    FROM incoming_customers AS offered WHERE email IS NOT NULL)
WHERE stored_matches + incoming_matches > 0
"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, entry_no, '{key}' AS column_name, {_PRIMARY_KEYS[table]} AS row_key,
        {key} AS missing_id
    FROM incoming_{table}
    WHERE {key} IS NOT NULL
        AND NOT ({_key_exists_in(key, f"shop_{parent}")} OR {_key_exists_in(key, f"incoming_{parent}")})
    """ for table, key, parent in _FOREIGN_KEYS)

_INCOMING_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_checked FROM incoming_{table}"
    for table in _PRIMARY_KEYS
)

CHECK_SUMMARY = f"""
WITH failing AS (
    SELECT table_name, rule_kind, entry_no FROM ({_VIOLATIONS})
    UNION SELECT table_name, 'primary_key', entry_no FROM ({CHECK_PRIMARY_KEYS})
    UNION SELECT 'customers', 'unique', entry_no FROM ({CHECK_UNIQUE_EMAIL})
    UNION SELECT table_name, 'foreign_key', entry_no FROM ({CHECK_FOREIGN_KEYS})),
checked AS (
    SELECT *,
        unnest(['required', 'type', 'value', 'primary_key', 'unique', 'foreign_key']) AS rule_kind
    FROM ({_INCOMING_ROW_COUNTS}))
SELECT table_name, rule_kind, rows_checked, count(entry_no) AS rows_failing
FROM checked LEFT JOIN failing USING (table_name, rule_kind)
GROUP BY ALL
"""

_DUPLICATE_EMAILS = (
    "SELECT lower(email) FROM shop_customers GROUP BY ALL HAVING count(*) > 1"
)

CHECK_STORED = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {_PRIMARY_KEYS[table]} AS row_key, '{kind}' AS rule_kind,
        '{name}' AS column_name
    FROM shop_{table} WHERE NOT ({holds})
    """
    for table, kind, name, holds in [
        *_VALIDATION_RULES,
        ("customers", "unique", "email", f"lower(email) NOT IN ({_DUPLICATE_EMAILS})"),
        *(
            (child, "foreign_key", key, _key_exists_in(key, f"shop_{parent}"))
            for child, key, parent in _FOREIGN_KEYS
        ),
    ]
)

TRANSACTION_PRECHECK = f"""{WITH_VALIDATED},
findings AS (
    SELECT batch_id, table_name,
        malformed OR {_is_duplicate_key("order_id", "orders")}
            OR NOT {_key_exists_in("customer_id", "shop_customers")} AS is_bad
    FROM new_orders
    UNION ALL
    SELECT batch_id, table_name,
        malformed OR {_is_duplicate_key("item_id", "order_items")}
            OR NOT {_key_exists_in("product_id", "shop_products")}
            OR NOT {_key_exists_in("order_id", "shop_orders")} AND NOT EXISTS (
                FROM incoming_orders AS own
                WHERE own.batch_id = item.batch_id AND own.order_id = item.order_id)
    FROM new_order_items AS item
    UNION ALL
    SELECT batch_id, 'products', sum(quantity) > stock_qty
    FROM new_order_items JOIN shop_products USING (product_id)
    WHERE NOT malformed
    GROUP BY batch_id, product_id, stock_qty)
SELECT batch_id,
    count(*) FILTER (is_bad AND table_name = 'orders') AS bad_orders,
    count(*) FILTER (is_bad AND table_name = 'order_items') AS bad_items,
    count(*) FILTER (is_bad AND table_name = 'products') AS short_products,
    NOT bool_or(is_bad) AS would_commit
FROM findings GROUP BY batch_id
"""

# Changes


def _keys(table: str) -> list[str]:
    return (
        [_PRIMARY_KEYS[table], "lower(email)"]
        if table == "customers"
        else [_PRIMARY_KEYS[table]]
    )


def _is_orphan(table: str, prefix: str) -> str:
    lacks = [
        f"NOT {_key_exists_in(key, prefix + parent)}"
        for child, key, parent in _FOREIGN_KEYS
        if child == table
    ]
    return " OR ".join(lacks) or "false"


def _build_load_ctes(table: str) -> str:
    """``sorted_<table>``, the log with verdicts, and ``loaded_<table>``, the ids afterwards."""
    is_taken = " OR ".join(
        f"""{_key_exists_in(key, f"shop_{table}")}
        OR entry_no > min(entry_no) OVER (PARTITION BY {key}, malformed, is_orphan)"""
        for key in _keys(table)
    )
    return f"""sorted_{table} AS (
        SELECT table_name, entry_no, row_key,
            CASE WHEN malformed THEN 'malformed'
                 WHEN is_orphan THEN 'orphan'
                 WHEN {is_taken} THEN 'duplicate'
                 ELSE 'accepted' END AS verdict
        FROM (SELECT *, {_is_orphan(table, "loaded_")} AS is_orphan FROM new_{table})),
    loaded_{table} AS (
        SELECT {_PRIMARY_KEYS[table]} FROM shop_{table}
        UNION ALL SELECT row_key FROM sorted_{table} WHERE verdict = 'accepted')"""


def _build_batch_status_query(table: str) -> str:
    clashes = " OR ".join(_is_duplicate_key(key, table) for key in _keys(table))
    is_later = " OR ".join(
        f"batch_id > min(batch_id) OVER (PARTITION BY {key}, bad_rows > 0)"
        for key in _keys(table)
    )
    return f"""{WITH_VALIDATED},
    marked AS (
        SELECT *, malformed OR {clashes} OR {_is_orphan(table, "shop_")} AS is_bad
        FROM new_{table}),
    counted AS (
        SELECT *, count(*) FILTER (is_bad) OVER (PARTITION BY batch_id) AS bad_rows FROM marked)
    SELECT batch_id, count(*) AS row_count, bad_rows,
        CASE WHEN bad_rows > 0 THEN 'invalid'
             WHEN bool_or(is_later) THEN 'conflict'
             ELSE 'appended' END AS verdict
    FROM (SELECT *, {is_later} AS is_later FROM counted)
    GROUP BY batch_id, bad_rows
    """


DATABASE_LOAD = f"""{WITH_VALIDATED}, {", ".join(map(_build_load_ctes, _PRIMARY_KEYS))}
{" UNION ALL ".join(f"FROM sorted_{table}" for table in _PRIMARY_KEYS)}
"""

_LOOKUPS = {
    "city_customers": (
        "customers",
        "city = (SELECT arg_min(city, customer_id) FROM shop_customers)",
    ),
    "shop_state_cohort": (
        "customers",
        "state = 'Maharashtra' AND join_date::TEXT LIKE '2024-%'",
    ),
    "shop_costly_products": (
        "products",
        "category = 'Electronics' AND unit_price > 2000",
    ),
    "shop_delivered_orders": ("orders", "status = 'Delivered'"),
    "shop_live_orders": (
        "orders",
        "order_date BETWEEN '2024-08-10' AND '2024-08-25' AND status <> 'Cancelled'",
    ),
    "shop_orders_since": ("orders", "order_date >= '2024-08-10'"),
}

LIVE_TABLE_LOOKUPS = (
    f"{WITH_VALIDATED}, {', '.join(map(_build_load_ctes, _PRIMARY_KEYS))}"
    + " UNION ALL ".join(
        f"""
    SELECT '{stage}' AS stage, '{name}' AS lookup, count(*) AS row_count,
        coalesce(sum(id), 0)::DECIMAL(38, 0) AS id_sum
    FROM (
        SELECT {_PRIMARY_KEYS[table]} AS id FROM shop_{table} WHERE {condition}
        UNION ALL
        SELECT {_PRIMARY_KEYS[table]} FROM new_{table} JOIN sorted_{table} USING (entry_no)
        WHERE verdict = 'accepted' AND '{stage}' <> 'loaded' AND {condition})
    """
        for stage in ("loaded", "appended", "compacted")
        for name, (table, condition) in _LOOKUPS.items()
    )
)

SALES_MART = """
SELECT date_trunc('month', order_date)::DATE AS order_month, state, category, status,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
    sum(gross)::DECIMAL(38, 2) AS gross_amount,
    sum(round(gross * (100 - coalesce(discount_pct, 0)) * 0.01, 2))::DECIMAL(38, 2) AS net_amount
FROM (SELECT *, quantity * unit_price::DECIMAL(24, 2) AS gross FROM shop_order_items)
    LEFT JOIN shop_orders USING (order_id)
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN shop_products USING (product_id)
GROUP BY ALL
"""

APPEND_CUSTOMERS = _build_batch_status_query("customers")

APPEND_ORDERS = _build_batch_status_query("orders")

APPEND_ORDER_ITEMS = _build_batch_status_query("order_items")

APPEND_PRODUCTS = f"""
SELECT * FROM shop_products
UNION ALL
SELECT product_id, product_name, category, brand, try_cast(unit_price AS DECIMAL(10, 2)),
    try_cast(coalesce(stock_qty, 0) AS INT)
FROM incoming_products JOIN ({_build_batch_status_query("products")}) USING (batch_id)
WHERE verdict = 'appended'
"""

REDUCE_STOCK = f"""{WITH_VALIDATED},
items AS (
    FROM new_order_items WHERE NOT malformed
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY item_id))
SELECT product_id, stock_qty AS stock_before, coalesce(sum(quantity), 0)::BIGINT AS units_ordered,
    units_ordered > greatest(stock_qty, 0) AS is_refused,
    (stock_qty - CASE WHEN is_refused THEN 0 ELSE units_ordered END)::INT AS stock_after
FROM shop_products LEFT JOIN items USING (product_id)
GROUP BY product_id, stock_qty
"""

DECREMENT_ELECTRONICS_STOCK = """
SELECT * REPLACE (stock_qty - (category = 'Electronics' AND stock_qty > 0)::INT AS stock_qty)
FROM shop_products
"""

UPSERT_PRODUCTS = f"""{WITH_VALIDATED},
winners AS (
    FROM incoming_products SEMI JOIN (FROM new_products WHERE NOT malformed) USING (entry_no)
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY product_id))
SELECT *, 'kept' AS merge_action FROM shop_products ANTI JOIN winners USING (product_id)
UNION ALL
SELECT product_id, winners.product_name, winners.category, winners.brand,
    winners.unit_price::DECIMAL(10, 2), coalesce(winners.stock_qty, known.stock_qty, 0)::INT,
    CASE WHEN known.product_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM winners LEFT JOIN shop_products AS known USING (product_id)
"""
