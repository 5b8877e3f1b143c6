"""What the sales queries return, stated in DuckDB SQL. The tests compare the two."""

_TABLE_COLUMNS = {
    "customers": "customer_id, customer_name, segment, country, city, state, postal_code, region",
    "orders": """row_id AS id, order_id, order_date, ship_date, ship_mode, customer_id,
        product_id, sales, quantity, discount, profit""",
    "products": "product_id, product_name, category, sub_category",
}

SPLIT_CUSTOMERS = f"SELECT DISTINCT {_TABLE_COLUMNS['customers']} FROM store_raw"

SPLIT_ORDERS = f"SELECT DISTINCT {_TABLE_COLUMNS['orders']} FROM store_raw"

SPLIT_PRODUCTS = f"SELECT DISTINCT {_TABLE_COLUMNS['products']} FROM store_raw"

# Going through text rounds the amount as it is written, not its binary approximation.
WITH_SALES = f"""
WITH lines AS (
    SELECT *, try_cast(sales::VARCHAR AS DECIMAL(18, 4))::DECIMAL(38, 4) AS amount,
        CASE WHEN NOT isnan(sales) THEN sales END AS known_sales
    FROM ({SPLIT_ORDERS})),
names AS (SELECT DISTINCT customer_id, customer_name FROM store_raw WHERE customer_id IS NOT NULL),
accounts AS (
    SELECT customer_id, sum(amount) AS total, round(sum(amount), 2)::DOUBLE AS total_sales,
        count(order_id) AS order_count, count(*) AS line_count, max(known_sales) AS highest_sale
    FROM lines GROUP BY customer_id),
customers AS (SELECT * FROM names JOIN accounts USING (customer_id)),
mean_line AS (
    SELECT sum(amount) AS line_sum, count(amount) AS n_lines,
        (((line_sum * 10000)::HUGEINT + sign(line_sum) * 50 * n_lines)
            // nullif(100 * n_lines, 0)) / 100 AS avg_sales
    FROM lines),
mean_account AS (SELECT sum(total) AS account_sum, count(total) AS n_accounts FROM accounts)
"""

FAN_OUT_AUDIT = f"""{WITH_SALES},
entries AS (
    SELECT 'customers' AS table_name, customer_id AS key_value, customer_name AS name
    FROM ({SPLIT_CUSTOMERS})
    UNION ALL SELECT 'products', product_id, product_name FROM ({SPLIT_PRODUCTS})),
repeated AS (
    SELECT table_name, key_value, count(*) AS table_rows, count(DISTINCT [name]) AS name_count
    FROM entries GROUP BY ALL HAVING count(*) > 1),
used AS (
    SELECT 'customers' AS table_name, customer_id AS key_value, line_count FROM accounts
    UNION ALL SELECT 'products', product_id, count(*) FROM lines GROUP BY product_id)
SELECT *, line_count * (table_rows - 1) AS surplus_rows
FROM repeated JOIN used USING (table_name, key_value)
"""

CORRECTED_LINES = f"""
WITH versions AS (
    SELECT {_TABLE_COLUMNS["orders"]}, max(loaded_at) AS loaded_at FROM store_raw GROUP BY ALL),
aged AS (
    SELECT id, coalesce(try_cast(sales::VARCHAR AS DECIMAL(18, 4)), 0) AS amount,
        row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, amount DESC) AS age
    FROM versions WHERE id IS NOT NULL)
SELECT id AS row_id, max(age) AS versions, round(sum(amount), 2)::DOUBLE AS surplus_sales
FROM aged WHERE age > 1 GROUP BY id
"""

SPLIT_LOAD = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS key_count,
        count(*) - count(id) AS null_key_rows
    FROM (SELECT DISTINCT {columns} FROM store_raw) AS loaded (id)
    """ for table, columns in _TABLE_COLUMNS.items())

INCREMENTAL_LOAD = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
        count(*) FILTER (in_first) AS rows_before,
        count(*) FILTER (in_second) AS rows_offered,
        count(*) FILTER (NOT in_first) AS rows_added,
        count(*) AS rows_after
    FROM (
        SELECT {columns},
            bool_or((loaded_at < TIMESTAMP '2024-07-01') IS TRUE) AS in_first,
            bool_or((loaded_at < TIMESTAMP '2024-07-01') IS NOT TRUE) AS in_second
        FROM store_raw GROUP BY ALL)
    """ for table, columns in _TABLE_COLUMNS.items())

CURRENT_CUSTOMERS = f"""
SELECT {_TABLE_COLUMNS["customers"]}, order_date AS last_order_date
FROM store_raw
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY order_date DESC, loaded_at DESC, row_id DESC, customer_name DESC, segment DESC,
        country DESC, city DESC, state DESC, postal_code DESC, region DESC) = 1
"""

CUSTOMER_HISTORY = f"""
WITH days AS (
    SELECT {_TABLE_COLUMNS["customers"]}, order_date AS valid_from,
        row({_TABLE_COLUMNS["customers"]}) AS details
    FROM store_raw
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_date
        ORDER BY loaded_at DESC, row_id DESC, customer_name DESC, segment DESC, country DESC,
            city DESC, state DESC, postal_code DESC, region DESC) = 1),
changes AS (
    FROM days
    QUALIFY details IS DISTINCT FROM lag(details) OVER (
        PARTITION BY customer_id ORDER BY valid_from)),
versions AS (
    SELECT customer_id, row_number() OVER in_order AS version_no, * EXCLUDE (customer_id, details),
        lead(valid_from) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT versions.*, count(*) AS line_count
FROM versions JOIN ({SPLIT_ORDERS}) USING (customer_id)
WHERE order_date >= valid_from AND (order_date >= valid_to) IS NOT TRUE
GROUP BY ALL
"""

LINES_ABOVE_AVERAGE = f"""{WITH_SALES}
SELECT lines.* EXCLUDE (amount, known_sales), (SELECT avg_sales FROM mean_line) AS avg_sales
FROM lines
WHERE amount * (SELECT n_lines FROM mean_line) > (SELECT line_sum FROM mean_line)
"""

HIGHEST_LINE = f"""{WITH_SALES}
SELECT customer_id, customer_name, order_id, highest_sale
FROM lines JOIN customers USING (customer_id)
WHERE known_sales = highest_sale
ORDER BY customer_id
"""

LINE_NUMBERS = f"""{WITH_SALES}
SELECT customer_id, customer_name, order_id, known_sales AS sales,
    row_number() OVER (
        PARTITION BY customer_id ORDER BY known_sales DESC, id, order_id, customer_name
    ) AS order_rank
FROM lines JOIN names USING (customer_id)
"""

HIGHEST_ORDER_VALUE = f"""{WITH_SALES}
SELECT customer_id, customer_name, highest_sale AS highest_order_value FROM customers
"""

LARGEST_WHOLE_ORDER = f"""{WITH_SALES},
largest AS (
    SELECT customer_id, order_id, round(sum(amount), 2)::DOUBLE AS order_value,
        count(*) AS line_count
    FROM lines WHERE order_id IS NOT NULL
    GROUP BY customer_id, order_id
    QUALIFY sum(amount) = max(sum(amount)) OVER (PARTITION BY customer_id))
SELECT * FROM names JOIN largest USING (customer_id)
"""

SINGLE_LINE_CUSTOMERS = f"""{WITH_SALES}
SELECT customer_id, customer_name, order_count FROM customers WHERE order_count = 1
ORDER BY customer_name
"""

SINGLE_ORDER_CUSTOMERS = f"""{WITH_SALES}
SELECT customer_id, customer_name, min(order_id) AS order_id, count(order_id) AS line_count
FROM lines JOIN names USING (customer_id)
GROUP BY customer_id, customer_name
HAVING count(DISTINCT lines.order_id) = 1
"""

CUSTOMER_TOTALS = (
    f"{WITH_SALES} SELECT customer_id, customer_name, total_sales FROM customers"
)

ABOVE_LINE_AVERAGE = f"""{WITH_SALES}
SELECT customer_id, customer_name, total_sales, (SELECT avg_sales FROM mean_line) AS avg_sales
FROM customers
WHERE round(total, 2) * (SELECT n_lines FROM mean_line) > (SELECT line_sum FROM mean_line)
ORDER BY customer_id
"""

_ABOVE_MEAN_ACCOUNT = """
total * (SELECT n_accounts FROM mean_account) > (SELECT account_sum FROM mean_account)
"""

ABOVE_AVERAGE_CUSTOMERS = f"{CUSTOMER_TOTALS} WHERE {_ABOVE_MEAN_ACCOUNT}"

CUSTOMER_RANK = f"""{WITH_SALES}
SELECT customer_id, customer_name, total_sales, rank() OVER (ORDER BY total DESC) AS sales_rank
FROM customers
"""

LEADERBOARD = f"""{WITH_SALES}
SELECT customer_name, total::DOUBLE AS total_sales, rank() OVER (ORDER BY total DESC) AS sales_rank
FROM customers ORDER BY sales_rank
"""

TOP_RANKED = f"""{WITH_SALES},
ranked AS (SELECT *, rank() OVER (ORDER BY total DESC) AS sales_rank FROM accounts)
SELECT customer_id, customer_name, total_sales, sales_rank
FROM names JOIN ranked USING (customer_id) WHERE sales_rank <= 3
"""

TOP_CUSTOMERS = f"""{CUSTOMER_TOTALS} WHERE total IS NOT NULL
ORDER BY round(total, 2) DESC, customer_id, customer_name LIMIT 5
"""

BOTTOM_CUSTOMERS = f"""{CUSTOMER_TOTALS} WHERE total IS NOT NULL
ORDER BY round(total, 2), customer_id, customer_name LIMIT 5
"""

TOP_PRODUCTS = f"""{WITH_SALES}
SELECT category, product_id, round(sum(amount), 2)::DOUBLE AS total_sales,
    rank() OVER (PARTITION BY category ORDER BY sum(amount) DESC) AS sales_rank
FROM lines JOIN (SELECT DISTINCT category, product_id FROM store_raw) USING (product_id)
WHERE category IS NOT NULL AND amount IS NOT NULL
GROUP BY category, product_id
QUALIFY sales_rank <= 3
"""

CUSTOMER_INSIGHTS = f"""{WITH_SALES}
SELECT customer_id, customer_name, total_sales, order_count, highest_sale AS highest_order_value,
    total IS NOT NULL AND row_number() OVER best <= 5 AS is_top,
    total IS NOT NULL AND row_number() OVER weakest <= 5 AS is_bottom,
    order_count = 1 AS is_single,
    ({_ABOVE_MEAN_ACCOUNT}) IS TRUE AS is_above_average
FROM customers
WINDOW best AS (ORDER BY round(total, 2) DESC, customer_id, customer_name),
    weakest AS (ORDER BY round(total, 2), customer_id, customer_name)
"""

CUSTOMER_IDENTITY = """
WITH RECURSIVE traces AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(customer_name, ' ')), '') AS name, city,
        postal_code
    FROM store_raw WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT one.customer_id AS reached, other.customer_id AS next_id
    FROM traces AS one JOIN traces AS other USING (name, city, postal_code)),
reach AS (
    SELECT customer_id, customer_id AS reached FROM traces
    UNION SELECT customer_id, next_id FROM reach JOIN links USING (reached))
SELECT customer_id, min(reached) AS person_id, count(*) AS id_count FROM reach GROUP BY customer_id
"""

_REPORTS = {
    "store_lines_above_average": LINES_ABOVE_AVERAGE,
    "store_highest_line": HIGHEST_LINE,
    "store_customer_totals": CUSTOMER_TOTALS,
    "store_above_line_average": ABOVE_LINE_AVERAGE,
    "store_customer_rank": CUSTOMER_RANK,
    "store_line_numbers": LINE_NUMBERS,
    "store_top_ranked": TOP_RANKED,
    "store_leaderboard": LEADERBOARD,
    "store_top_customers": TOP_CUSTOMERS,
    "store_bottom_customers": BOTTOM_CUSTOMERS,
    "store_single_line_customers": SINGLE_LINE_CUSTOMERS,
    "store_above_average_customers": ABOVE_AVERAGE_CUSTOMERS,
    "store_highest_order_value": HIGHEST_ORDER_VALUE,
}

REPORT_RUN = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({report})"
    for name, report in _REPORTS.items()
)
