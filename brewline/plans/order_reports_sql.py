"""Reference SQL (DuckDB dialect) for the order reports, used to test them.

Each constant states what one report returns, over the stored tables
registered as views under their own names. ACCEPTED_ORDERS is the shared
prefix: whole-order validation written as plain SQL.
"""

ACCEPTED_ORDERS = """
WITH h AS (
  SELECT DISTINCT id, "timestamp", store_id, customer_id, payment_method_id, num_product, status
  FROM order_heads
), hf AS (
  SELECT h.*,
    store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shops s WHERE s.id = h.store_id) AS fk_store,
    customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.id = h.customer_id) AS fk_customer,
    payment_method_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM pay_methods p WHERE p.id = h.payment_method_id) AS fk_payment_method
  FROM h
), ha AS (
  SELECT id, count(*) AS n_heads,
    bool_or("timestamp" IS NULL) AS null_timestamp, bool_or(store_id IS NULL) AS null_store_id,
    bool_or(customer_id IS NULL) AS null_customer_id,
    bool_or(payment_method_id IS NULL) AS null_payment_method_id,
    bool_or(num_product IS NULL) AS null_num_product,
    bool_or(fk_store) AS fk_store, bool_or(fk_customer) AS fk_customer,
    bool_or(fk_payment_method) AS fk_payment_method,
    any_value("timestamp") AS "timestamp", any_value(store_id) AS store_id,
    any_value(customer_id) AS customer_id, any_value(payment_method_id) AS payment_method_id,
    any_value(num_product) AS num_product, any_value(status) AS status
  FROM hf GROUP BY id
), la AS (
  SELECT order_id, count(*) AS n_lines,
    bool_or(quantity IS NULL) AS ln_quantity, bool_or(discount_percent IS NULL) AS ln_discount_percent,
    bool_or(subtotal IS NULL) AS ln_subtotal, bool_or(is_suggestion IS NULL) AS ln_is_suggestion,
    bool_or(NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.product_id)) AS fk_product,
    coalesce(sum(quantity), 0) AS units, coalesce(sum(subtotal), 0) AS revenue
  FROM order_lines l GROUP BY order_id
), verdict AS (
  SELECT coalesce(ha.id, la.order_id) AS order_id, ha.id IS NOT NULL AS has_header,
    list_sort(list_filter([
      CASE WHEN ha.id IS NULL THEN 'no_header' END,
      CASE WHEN ha.n_heads > 1 THEN 'pk_conflict' END,
      CASE WHEN ha.null_timestamp THEN 'null_timestamp' END,
      CASE WHEN ha.null_store_id THEN 'null_store_id' END,
      CASE WHEN ha.null_customer_id THEN 'null_customer_id' END,
      CASE WHEN ha.null_payment_method_id THEN 'null_payment_method_id' END,
      CASE WHEN ha.null_num_product THEN 'null_num_product' END,
      CASE WHEN ha.fk_store THEN 'fk_store' END,
      CASE WHEN ha.fk_customer THEN 'fk_customer' END,
      CASE WHEN ha.fk_payment_method THEN 'fk_payment_method' END,
      CASE WHEN la.ln_quantity THEN 'line_null_quantity' END,
      CASE WHEN la.ln_discount_percent THEN 'line_null_discount_percent' END,
      CASE WHEN la.ln_subtotal THEN 'line_null_subtotal' END,
      CASE WHEN la.ln_is_suggestion THEN 'line_null_is_suggestion' END,
      CASE WHEN la.fk_product THEN 'fk_product' END], lambda x: x IS NOT NULL)) AS reasons,
    coalesce(ha.n_heads, 0) AS n_heads, coalesce(la.n_lines, 0) AS n_lines,
    ha."timestamp", ha.store_id, ha.customer_id, ha.payment_method_id, ha.num_product, ha.status,
    coalesce(la.units, 0) AS units, coalesce(la.revenue, 0) AS revenue
  FROM ha FULL OUTER JOIN la ON ha.id = la.order_id
), acc AS (
  SELECT order_id AS id, "timestamp", store_id, customer_id, payment_method_id, num_product,
    status, n_lines, units, revenue,
    make_timestamp(((epoch_us("timestamp") + 500000) // 1000000) * 1000000) AS ts
  FROM verdict WHERE has_header AND len(reasons) = 0
), acc_lines AS (
  SELECT l.*, a.store_id, a.ts, CAST(a.ts AS DATE) AS order_date
  FROM order_lines l JOIN acc a ON l.order_id = a.id
)
"""

ORDER_VALUE_PER_ORDER = ACCEPTED_ORDERS + """
SELECT l.order_id, count(*) AS num_product, sum(CAST(p.unit_price AS BIGINT) * l.quantity) AS order_total
FROM acc_lines l JOIN products p ON p.id = l.product_id GROUP BY l.order_id
"""

REJECTED_ORDERS = ACCEPTED_ORDERS + """
SELECT order_id, reasons, n_heads, n_lines FROM verdict WHERE len(reasons) > 0
"""

QUANTITY_DISTRIBUTION = ACCEPTED_ORDERS + """
SELECT quantity, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share
FROM acc_lines GROUP BY quantity
"""

BASKET_SIZE_DISTRIBUTION = ACCEPTED_ORDERS + """
SELECT n_lines AS size, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM acc WHERE n_lines > 0 GROUP BY n_lines
"""

HOURLY_ORDER_PROFILE = ACCEPTED_ORDERS + """
SELECT isodow(ts) AS weekday, hour(ts) AS hour, count(*) AS orders, sum(revenue) AS revenue
FROM acc GROUP BY 1, 2
"""

SUGGESTION_UPTAKE = ACCEPTED_ORDERS + """
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE is_suggestion) AS suggested,
  count(*) FILTER (WHERE is_suggestion) / count(*) AS suggested_share,
  coalesce(sum(subtotal) FILTER (WHERE is_suggestion), 0) AS suggested_revenue
FROM acc_lines GROUP BY product_id
"""

CUSTOMER_ORDER_SUMMARY = ACCEPTED_ORDERS + """
SELECT customer_id, count(*) AS orders, sum(revenue) AS revenue, min(ts) AS first_order,
  max(ts) AS last_order, count(DISTINCT store_id) AS stores
FROM acc GROUP BY customer_id
"""

CUSTOMER_MONTHLY_COHORTS = ACCEPTED_ORDERS + """
, act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM acc),
first AS (SELECT customer_id, min(month) AS cohort FROM act GROUP BY customer_id),
cells AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_offset,
    count(*) AS customers
  FROM act JOIN first USING (customer_id) GROUP BY 1, 2)
SELECT cohort, month_offset, customers,
  customers / max(CASE WHEN month_offset = 0 THEN customers END) OVER (PARTITION BY cohort) AS retention
FROM cells
"""

STORE_DAILY_SALES = ACCEPTED_ORDERS + """
SELECT store_id, CAST(ts AS DATE) AS order_date, count(*) AS orders, sum(n_lines) AS lines,
  sum(units) AS units, sum(revenue) AS revenue
FROM acc GROUP BY 1, 2
"""

PRODUCT_DAILY_SALES = ACCEPTED_ORDERS + """
SELECT product_id, order_date, count(DISTINCT order_id) AS orders, count(*) AS lines,
  sum(quantity) AS units, sum(subtotal) AS revenue
FROM acc_lines GROUP BY 1, 2
"""

CATEGORY_REGION_REVENUE = ACCEPTED_ORDERS + """
SELECT c.name AS category, s.city AS region, CAST(date_trunc('month', l.order_date) AS DATE) AS month,
  count(*) AS lines, sum(l.quantity) AS units, sum(l.subtotal) AS revenue
FROM acc_lines l LEFT JOIN products p ON p.id = l.product_id
  LEFT JOIN categories c ON c.id = p.category_id LEFT JOIN shops s ON s.id = l.store_id
GROUP BY 1, 2, 3
"""

PAYMENT_MIX_BY_CITY = ACCEPTED_ORDERS + """
, cells AS (
  SELECT s.district AS city, a.payment_method_id, count(*) AS orders, sum(a.revenue) AS revenue
  FROM acc a LEFT JOIN shops s ON s.id = a.store_id GROUP BY 1, 2)
SELECT city, payment_method_id, pm.method_name, pm.bank, orders, revenue,
  orders / sum(orders) OVER (PARTITION BY city) AS share
FROM cells LEFT JOIN pay_methods pm ON pm.id = cells.payment_method_id
"""

TOP_PRODUCTS_PER_STORE = ACCEPTED_ORDERS + """
, sales AS (SELECT store_id, product_id, sum(quantity) AS units, sum(subtotal) AS revenue
  FROM acc_lines GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC, product_id) AS INTEGER) AS rank FROM sales)
SELECT store_id, rank, product_id, units, revenue FROM ranked WHERE rank <= 3
"""

STORE_RANK_IN_REGION = ACCEPTED_ORDERS + """
, per AS (SELECT a.store_id, s.city AS region, sum(a.revenue) AS revenue
  FROM acc a LEFT JOIN shops s ON s.id = a.store_id GROUP BY 1, 2)
SELECT store_id, region, revenue,
  CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS INTEGER) AS rank,
  CASE WHEN sum(revenue) OVER (PARTITION BY region) = 0 THEN 0.0
       ELSE revenue / sum(revenue) OVER (PARTITION BY region) END AS share
FROM per
"""

NUM_PRODUCT_AUDIT = ACCEPTED_ORDERS + """
SELECT id, num_product, n_lines, num_product - n_lines AS gap FROM acc WHERE num_product <> n_lines
"""

PRODUCT_PAIR_COUNTS = ACCEPTED_ORDERS + """
, op AS (SELECT DISTINCT order_id, product_id FROM acc_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM op),
single AS (SELECT product_id, count(*) AS k FROM op GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders * n.n / (sa.k * sb.k) AS lift
FROM pairs, n, single sa, single sb WHERE sa.product_id = product_a AND sb.product_id = product_b
"""

PRICE_LINES = """
SELECT l.order_id, l.product_id, l.quantity, p.unit_price,
  CAST(p.unit_price AS BIGINT) * l.quantity AS subtotal, l.subtotal AS stored_subtotal
FROM order_lines l JOIN products p ON p.id = l.product_id
"""

COUNT_ORDER_LINES = """
SELECT order_id, count(*) AS num_product, sum(quantity) AS units,
  count(DISTINCT product_id) AS distinct_products
FROM order_lines GROUP BY order_id
"""

SCAN_PRODUCTS = "SELECT id, name, unit_price FROM products"
