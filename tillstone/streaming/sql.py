"""DuckDB reference queries that the tests compare with the streaming jobs' final results."""

from tillstone.plans.catalog.sql import CLEAN
from tillstone.plans.shop.sql import WITH_VALIDATED
from tillstone.plans.store.sql import WITH_SALES

CATALOG_CLEAN = CLEAN

CUSTOMER_TOTALS = f"""{WITH_SALES}
SELECT customer_id, line_count, total_sales, highest_sale
FROM accounts WHERE customer_id IS NOT NULL
"""

STATUS_SUMMARY = f"""{WITH_VALIDATED}
SELECT received_at::DATE AS received_day, status, count(*) AS total_orders,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM new_orders WHERE NOT malformed GROUP BY ALL
"""

ORDER_INTAKE = f"""{WITH_VALIDATED}
SELECT entry_no, order_id, customer_id,
    CASE WHEN malformed THEN 'malformed'
         WHEN NOT has_customer THEN 'orphan'
         WHEN order_id IN (SELECT order_id FROM shop_orders)
             OR entry_no > min(entry_no) OVER (PARTITION BY order_id, malformed, has_customer)
             THEN 'duplicate'
         ELSE 'accepted' END AS verdict
FROM (
    SELECT *, customer_id IN (SELECT customer_id FROM shop_customers) AS has_customer
    FROM new_orders)
"""

ORDER_ITEM_MATCH = """
SELECT head.entry_no AS order_entry_no, item.entry_no AS item_entry_no, order_id, product_id,
    product_name, quantity, item.unit_price
FROM incoming_orders AS head
JOIN incoming_order_items AS item USING (order_id, batch_id)
LEFT JOIN shop_products USING (product_id)
WHERE item.received_at
    BETWEEN head.received_at - INTERVAL 24 HOURS AND head.received_at + INTERVAL 24 HOURS
"""
