"""Reference SQL (DuckDB dialect) for the order checks, used to test them."""

CHECK_NOT_NULL = """
SELECT id, "timestamp", store_id, customer_id, payment_method_id, num_product, status,
  list_filter([CASE WHEN id IS NULL THEN 'id' END,
               CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
               CASE WHEN store_id IS NULL THEN 'store_id' END,
               CASE WHEN customer_id IS NULL THEN 'customer_id' END,
               CASE WHEN payment_method_id IS NULL THEN 'payment_method_id' END,
               CASE WHEN num_product IS NULL THEN 'num_product' END],
              lambda x: x IS NOT NULL) AS missing
FROM order_heads
WHERE id IS NULL OR "timestamp" IS NULL OR store_id IS NULL OR customer_id IS NULL
   OR payment_method_id IS NULL OR num_product IS NULL
"""

CHECK_FOREIGN_KEYS = """
SELECT 'order_heads.store_id' AS fk, CAST(store_id AS VARCHAR) AS value, count(*) AS n_rows
FROM order_heads WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM shops) GROUP BY store_id
UNION ALL
SELECT 'order_heads.customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM order_heads WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM members) GROUP BY customer_id
UNION ALL
SELECT 'order_heads.payment_method_id', CAST(payment_method_id AS VARCHAR), count(*)
FROM order_heads WHERE payment_method_id IS NOT NULL
  AND payment_method_id NOT IN (SELECT id FROM pay_methods) GROUP BY payment_method_id
UNION ALL
SELECT 'order_lines.order_id', order_id, count(*)
FROM order_lines WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT id FROM order_heads WHERE id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_lines.product_id', product_id, count(*)
FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products) GROUP BY product_id
UNION ALL
SELECT 'products.category_id', CAST(category_id AS VARCHAR), count(*)
FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories) GROUP BY category_id
"""

ROUND_TO_SECOND = """
SELECT id, "timestamp",
  make_timestamp(((epoch_us("timestamp") + 500000) // 1000000) * 1000000) AS rounded
FROM order_heads
"""
