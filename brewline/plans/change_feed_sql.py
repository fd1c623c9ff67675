"""Reference SQL (DuckDB dialect) for the change-feed jobs, used to test them.

DECODED_FEED is the shared prefix: every record with its status, envelope
fields, position and raw row images, written with DuckDB's JSON functions.
"""

from brewline.plans.order_reports_sql import ACCEPTED_ORDERS

DECODED_FEED = """
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp",
    decode(key) AS key_text, decode(value) AS value_text
  FROM change_feed
), msg AS (
  SELECT *,
    value_text IS NOT NULL AND (NOT coalesce(json_valid(value_text), false)
      OR NOT starts_with(trim(value_text), '{') OR NOT ends_with(trim(value_text), '}')) AS bad_message
  FROM raw
), env AS (
  SELECT *,
    CASE WHEN NOT bad_message AND value_text IS NOT NULL
              AND coalesce(json_type(value_text, '$.schema'), 'NULL') <> 'NULL'
              AND coalesce(json_type(value_text, '$.payload'), 'NULL') <> 'NULL'
         THEN json_extract(value_text, '$.payload')::VARCHAR
         WHEN NOT bad_message THEN value_text END AS e
  FROM msg
), classified AS (
  SELECT *,
    CASE WHEN value_text IS NULL THEN 'tombstone'
         WHEN bad_message OR coalesce(json_type(e), '') <> 'OBJECT' THEN 'malformed'
         WHEN json_extract_string(e, '$.op') IN ('r', 'c', 'u', 'd') THEN 'change'
         ELSE 'other' END AS status
  FROM env
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", key_text, value_text, status,
    CASE WHEN status = 'change' THEN json_extract_string(e, '$.op') END AS op,
    CASE WHEN status = 'change' THEN json_extract_string(e, '$.source.db') END AS db,
    CASE WHEN status = 'change' THEN json_extract_string(e, '$.source.table') END AS table_name,
    CASE WHEN status = 'change'
         THEN CAST(string_split(json_extract_string(e, '$.source.file'), '.')[-1] AS BIGINT) END AS file_no,
    CASE WHEN status = 'change' THEN CAST(json_extract(e, '$.source.pos') AS BIGINT) END AS pos,
    CASE WHEN status = 'change' THEN CAST(json_extract(e, '$.source.row') AS INTEGER) END AS "row",
    CASE WHEN status = 'change' THEN CAST(json_extract(e, '$.source.ts_ms') AS BIGINT) END AS source_ts_ms,
    CASE WHEN status = 'change' AND json_type(e, '$.before') = 'OBJECT'
         THEN json_extract(e, '$.before')::VARCHAR END AS before,
    CASE WHEN status = 'change' AND json_type(e, '$.after') = 'OBJECT'
         THEN json_extract(e, '$.after')::VARCHAR END AS after
  FROM classified
), kept AS (
  SELECT * FROM decoded WHERE status = 'change' AND db = 'shopdb'
)
"""

CDC_FILTER = DECODED_FEED + """
SELECT topic, "partition", "offset", status AS kind,
  CASE WHEN status = 'tombstone' THEN string_split(topic, '.')[-1] ELSE table_name END AS table_name
FROM decoded
WHERE (status = 'change' AND db = 'shopdb')
   OR (status = 'tombstone' AND starts_with(topic, 'cdc.shopdb.'))
"""

CDC_REJECTS = DECODED_FEED + """
SELECT topic, "partition", "offset", "timestamp", key_text AS key, value_text AS value,
  'malformed' AS reason
FROM decoded WHERE status = 'malformed'
"""

CDC_BROKER_LAG = DECODED_FEED + """
, lag AS (SELECT topic, "partition", "offset", epoch_ms("timestamp") - source_ts_ms AS lag_ms
  FROM kept WHERE op <> 'r')
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset,
  max("offset") AS max_offset, max(lag_ms) AS max_lag_ms, avg(lag_ms) AS mean_lag_ms,
  count(*) FILTER (WHERE lag_ms > 60000) AS late_records
FROM lag GROUP BY topic, "partition"
"""

CDC_COMPACT = DECODED_FEED + """
, recs AS (
  SELECT coalesce(CAST(json_extract(after, '$.id') AS BIGINT),
                  CAST(json_extract(before, '$.id') AS BIGINT)) AS k,
    op, after, [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position
  FROM kept WHERE table_name = 'customers'
), last AS (SELECT k, arg_max(op, position) AS op, arg_max(after, position) AS after
  FROM recs GROUP BY k)
SELECT CAST(json_extract(after, '$.id') AS BIGINT) AS id,
  json_extract_string(after, '$.name') AS name,
  json_extract_string(after, '$.phone_number') AS phone_number,
  make_timestamp(CAST(json_extract(after, '$.updated_at') AS BIGINT) * 1000) AS updated_at
FROM last WHERE op <> 'd'
"""

CDC_REBUILD_ORDERS = DECODED_FEED + """
, recs AS (
  SELECT coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS k,
    op, after, [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position
  FROM kept WHERE table_name = 'orders'
), last AS (SELECT k, arg_max(op, position) AS op, arg_max(after, position) AS after
  FROM recs GROUP BY k)
SELECT json_extract_string(after, '$.id') AS id,
  make_timestamp(CAST(json_extract(after, '$.timestamp') AS BIGINT) * 1000) AS "timestamp",
  CAST(json_extract(after, '$.store_id') AS BIGINT) AS store_id,
  CAST(json_extract(after, '$.customer_id') AS BIGINT) AS customer_id,
  CAST(json_extract(after, '$.payment_method_id') AS BIGINT) AS payment_method_id,
  CAST(json_extract(after, '$.num_product') AS INTEGER) AS num_product,
  json_extract_string(after, '$.status') AS status
FROM last WHERE op <> 'd'
"""

_LINE_IMAGES = """
, lrecs AS (
  SELECT DISTINCT ON (file_no, pos, "row", op, CASE WHEN op = 'r' THEN after END)
    op, before, after
  FROM kept WHERE table_name = 'order_details'
), signed AS (
  SELECT after AS img, 1 AS n FROM lrecs WHERE after IS NOT NULL
  UNION ALL SELECT before AS img, -1 AS n FROM lrecs WHERE before IS NOT NULL
), typed AS (
  SELECT json_extract_string(img, '$.order_id') AS order_id,
    json_extract_string(img, '$.product_id') AS product_id,
    CAST(json_extract(img, '$.quantity') AS INTEGER) AS quantity,
    CAST(json_extract(img, '$.discount_percent') AS INTEGER) AS discount_percent,
    CAST(json_extract(img, '$.subtotal') AS INTEGER) AS subtotal,
    CASE lower(json_extract_string(img, '$.is_suggestion'))
      WHEN '1' THEN true WHEN 'true' THEN true WHEN '0' THEN false WHEN 'false' THEN false
    END AS is_suggestion,
    n
  FROM signed
), counted AS (
  SELECT order_id, product_id, quantity, discount_percent, subtotal, is_suggestion, sum(n) AS c
  FROM typed GROUP BY ALL HAVING sum(n) > 0
), lines AS (
  SELECT order_id, product_id, quantity, discount_percent, subtotal, is_suggestion
  FROM counted, range(CAST(c AS BIGINT))
)
"""

CDC_REPLAY_KEYLESS = DECODED_FEED + _LINE_IMAGES + """
SELECT * FROM lines
"""

CDC_REBUILD_ORDER_DETAILS = DECODED_FEED + _LINE_IMAGES + """
, orecs AS (
  SELECT coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS k,
    op, [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position
  FROM kept WHERE table_name = 'orders'
), deleted AS (SELECT k FROM orecs GROUP BY k HAVING arg_max(op, position) = 'd')
SELECT * FROM lines WHERE order_id NOT IN (SELECT k FROM deleted)
"""

CDC_SNAPSHOT_THEN_STREAM = DECODED_FEED + """
SELECT id, 'r' AS op, unit_price, CAST(0 AS BIGINT) AS file_no, CAST(0 AS BIGINT) AS pos
FROM products
UNION ALL
SELECT coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS id,
  op,
  CAST(CASE WHEN op = 'd' THEN json_extract(before, '$.unit_price')
            ELSE json_extract(after, '$.unit_price') END AS INTEGER) AS unit_price,
  file_no, pos
FROM kept WHERE table_name = 'products' AND op <> 'r'
"""

CDC_DECODE = DECODED_FEED + """
, keys AS (
  SELECT topic, "partition", "offset",
    CASE WHEN coalesce(json_type(key_text, '$.schema'), 'NULL') <> 'NULL'
              AND coalesce(json_type(key_text, '$.payload'), 'NULL') <> 'NULL'
         THEN json_extract(key_text, '$.payload')::VARCHAR ELSE key_text END AS kj
  FROM raw
), key_values AS (
  SELECT topic, "partition", "offset",
    CASE WHEN json_type(kj) = 'OBJECT' AND len(json_keys(kj)) = 1
         THEN json_extract_string(kj, '$.' || json_keys(kj)[1]) END AS key_value
  FROM keys
)
SELECT d.topic, d."partition", d."offset", status, op, db, table_name, file_no, pos, "row",
  CASE WHEN status = 'change' THEN json_extract_string(e.e, '$.source.snapshot') END AS snapshot,
  source_ts_ms AS ts_ms, key_value
FROM decoded d
JOIN env e USING (topic, "partition", "offset")
JOIN key_values k USING (topic, "partition", "offset")
"""

CDC_ROUTE = DECODED_FEED + """
SELECT topic, "partition", "offset", 'cdc.' || db || '.' || table_name AS routed_topic FROM kept
"""

STREAM_ORDER_STATUS_COUNTS = (
    "SELECT coalesce(status, 'open') AS status, count(*) AS orders FROM ("
    + CDC_REBUILD_ORDERS + ") current_orders GROUP BY 1")

CDC_MIRROR_DATABASE = DECODED_FEED + _LINE_IMAGES + """
, keyed AS (
  SELECT table_name,
    coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS k,
    arg_max(op, [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END]) AS op
  FROM kept WHERE table_name <> 'order_details' GROUP BY 1, 2
), deleted AS (SELECT k FROM keyed WHERE table_name = 'orders' AND op = 'd')
SELECT table_name, count(*) AS rows FROM keyed WHERE op <> 'd' GROUP BY 1
UNION ALL
SELECT 'order_details' AS table_name, count(*) AS rows
FROM lines WHERE order_id NOT IN (SELECT k FROM deleted)
"""


# The accepted-orders prefix continues this WITH list.
FEED_ORDER_RECONCILE = DECODED_FEED + _LINE_IMAGES + ACCEPTED_ORDERS.replace("WITH", ",", 1) + """
, orecs AS (
  SELECT coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS k,
    op, [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position
  FROM kept WHERE table_name = 'orders'
), feed_ids AS (SELECT DISTINCT k AS id FROM orecs),
deleted AS (SELECT k AS id FROM orecs GROUP BY k HAVING arg_max(op, position) = 'd'),
feed_lines AS (SELECT order_id AS id, count(*) AS n FROM lines GROUP BY order_id),
tills AS (SELECT id, n_lines FROM acc WHERE "timestamp" >= TIMESTAMP '2026-02-01 00:00:00'),
ids AS (SELECT id FROM feed_ids UNION SELECT id FROM tills)
SELECT ids.id,
  ids.id IN (SELECT id FROM feed_ids) AS in_feed,
  ids.id IN (SELECT id FROM tills) AS in_tills,
  ids.id IN (SELECT id FROM deleted) AS deleted,
  coalesce(fl.n, 0) AS feed_lines,
  coalesce(t.n_lines, 0) AS till_lines
FROM ids LEFT JOIN feed_lines fl ON fl.id = ids.id LEFT JOIN tills t ON t.id = ids.id
"""

# Price periods of the catalogue as a continuation of the WITH list.
_PRICE_PERIODS = """
, recs AS (
  SELECT DISTINCT ON (file_no, pos, "row", op, CASE WHEN op = 'r' THEN after END)
    coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS id,
    op, file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END AS after_snapshot,
    make_timestamp(source_ts_ms * 1000) AS t,
    CASE WHEN op <> 'd' THEN CAST(json_extract(after, '$.unit_price') AS INTEGER) END AS v
  FROM kept WHERE table_name = 'products'
), ordered AS (
  SELECT *, lag(v) OVER w AS prev_v, lag(op) OVER w AS prev_op
  FROM recs WINDOW w AS (PARTITION BY id ORDER BY file_no, pos, "row", after_snapshot)
), events AS (
  SELECT *,
    op <> 'd' AND (prev_op IS NULL OR prev_op = 'd' OR v IS DISTINCT FROM prev_v) AS opens
  FROM ordered
  WHERE (op <> 'd' AND (prev_op IS NULL OR prev_op = 'd' OR v IS DISTINCT FROM prev_v))
     OR (op = 'd' AND prev_op IS NOT NULL AND prev_op <> 'd')
), spans AS (
  SELECT *, lead(t) OVER (PARTITION BY id ORDER BY file_no, pos, "row", after_snapshot) AS valid_to
  FROM events
), periods AS (
  SELECT id, v AS unit_price, t AS valid_from, valid_to FROM spans WHERE opens
)
"""

PRODUCT_PRICE_HISTORY = DECODED_FEED + _PRICE_PERIODS + """
SELECT id, unit_price, valid_from, valid_to FROM periods
"""

PRICE_AT_ORDER_TIME = DECODED_FEED + _PRICE_PERIODS + ACCEPTED_ORDERS.replace("WITH", ",", 1) + """
, firsts AS (SELECT id, min(valid_from) AS first_from FROM periods GROUP BY id),
priced AS (
  SELECT l.order_id, l.product_id, l.quantity, a."timestamp" AS order_ts,
    coalesce(p.unit_price, CASE WHEN f.first_from IS NULL OR a."timestamp" < f.first_from
                                THEN c.unit_price END) AS price_then,
    l.subtotal AS stored_subtotal
  FROM order_lines l JOIN acc a ON l.order_id = a.id
  LEFT JOIN periods p ON p.id = l.product_id AND p.valid_from <= a."timestamp"
    AND (p.valid_to IS NULL OR a."timestamp" < p.valid_to)
  LEFT JOIN firsts f ON f.id = l.product_id
  LEFT JOIN products c ON c.id = l.product_id
)
SELECT order_id, product_id, quantity, order_ts, price_then,
  CAST(price_then AS BIGINT) * quantity AS expected, stored_subtotal,
  stored_subtotal = CAST(price_then AS BIGINT) * quantity AS matches
FROM priced
"""

CUSTOMER_PHONE_HISTORY = DECODED_FEED + """
, recs AS (
  SELECT DISTINCT ON (file_no, pos, "row", op, CASE WHEN op = 'r' THEN after END)
    coalesce(CAST(json_extract(after, '$.id') AS BIGINT),
             CAST(json_extract(before, '$.id') AS BIGINT)) AS id,
    op, file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END AS after_snapshot,
    make_timestamp(source_ts_ms * 1000) AS t,
    CASE WHEN op <> 'd' THEN json_extract_string(after, '$.name') END AS name,
    CASE WHEN op <> 'd' THEN json_extract_string(after, '$.phone_number') END AS phone_number
  FROM kept WHERE table_name = 'customers'
), ordered AS (
  SELECT *, lag(name) OVER w AS prev_name, lag(phone_number) OVER w AS prev_phone,
    lag(op) OVER w AS prev_op
  FROM recs WINDOW w AS (PARTITION BY id ORDER BY file_no, pos, "row", after_snapshot)
), events AS (
  SELECT *,
    op <> 'd' AND (prev_op IS NULL OR prev_op = 'd' OR name IS DISTINCT FROM prev_name
                   OR phone_number IS DISTINCT FROM prev_phone) AS opens,
    op = 'd' AND prev_op IS NOT NULL AND prev_op <> 'd' AS closes
  FROM ordered
), spans AS (
  SELECT *, lead(t) OVER (PARTITION BY id ORDER BY file_no, pos, "row", after_snapshot) AS valid_to
  FROM events WHERE opens OR closes
)
SELECT id, name, phone_number, t AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans WHERE opens
"""

DUPLICATE_CUSTOMER_GROUPS = "WITH RECURSIVE" + DECODED_FEED.replace("WITH", "", 1) + """
, held AS (
  SELECT id, phone_number FROM members
  UNION ALL
  SELECT CAST(json_extract(after, '$.id') AS BIGINT), json_extract_string(after, '$.phone_number')
  FROM kept WHERE table_name = 'customers' AND after IS NOT NULL
  UNION ALL
  SELECT CAST(json_extract(before, '$.id') AS BIGINT), json_extract_string(before, '$.phone_number')
  FROM kept WHERE table_name = 'customers' AND before IS NOT NULL
), links AS (
  SELECT DISTINCT a.id AS x, b.id AS y
  FROM held a JOIN held b ON a.phone_number = b.phone_number
  WHERE a.id IS NOT NULL AND b.id IS NOT NULL
), reach(x, y) AS (
  SELECT x, y FROM links
  UNION
  SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x
), groups AS (SELECT x AS id, min(y) AS group_id, count(*) AS group_size FROM reach GROUP BY x)
SELECT id, group_id, group_size FROM groups WHERE group_size >= 2
"""

STORE_HOURLY_REVENUE = CDC_REBUILD_ORDER_DETAILS.replace("SELECT * FROM lines WHERE", """
, current_lines AS (
  SELECT order_id, count(*) AS n, sum(subtotal) AS revenue FROM lines GROUP BY order_id
), current_orders AS (
  SELECT k, arg_max(after, position) AS after FROM (
    SELECT coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS k, after,
      [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position
    FROM kept WHERE table_name = 'orders') GROUP BY k
)
SELECT CAST(json_extract(after, '$.store_id') AS BIGINT) AS store_id,
  date_trunc('hour', make_timestamp(CAST(json_extract(after, '$.timestamp') AS BIGINT) * 1000)) AS hour_start,
  count(*) AS orders, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM current_orders o LEFT JOIN current_lines l ON l.order_id = o.k
WHERE k""").replace("order_id NOT IN (SELECT k FROM deleted)", "NOT IN (SELECT k FROM deleted) GROUP BY 1, 2")

ORDER_COMPLETION_TIMES = DECODED_FEED + """
, recs AS (
  SELECT json_extract_string(after, '$.id') AS id, op, source_ts_ms AS ms, json_extract_string(after, '$.status') AS status,
    CAST(json_extract(after, '$.store_id') AS BIGINT) AS store_id,
    [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position
  FROM kept WHERE table_name = 'orders' AND after IS NOT NULL
), placed AS (
  SELECT DISTINCT ON (id) * FROM recs WHERE op = 'c' ORDER BY id, position
), finished AS (
  SELECT p.id, arg_min(r.ms, r.position) AS ms FROM placed p JOIN recs r ON r.id = p.id AND r.position > p.position AND r.status = 'DONE'
  GROUP BY p.id
)
SELECT store_id, count(*) AS orders, count(f.ms) AS done, avg((f.ms - p.ms) / 1000.0) AS mean_seconds,
  CAST(max((f.ms - p.ms) / 1000.0) AS DOUBLE) AS max_seconds
FROM placed p LEFT JOIN finished f ON f.id = p.id
WHERE coalesce(status, '') <> 'DONE' GROUP BY store_id
"""

RECOVER_MISSED_CHANGES = DECODED_FEED.replace(
    "FROM change_feed", "FROM (SELECT * FROM change_feed UNION ALL BY NAME SELECT * FROM customer_feed)") + """
, recs AS (
  SELECT op, source_ts_ms AS ms, after, [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position,
    CAST(coalesce(json_extract(after, '$.id'), json_extract(before, '$.id')) AS BIGINT) AS id
  FROM kept WHERE table_name = 'customers'
), taken AS (SELECT max(ms) AS ms FROM recs WHERE op = 'r'),
last AS (
  SELECT id, arg_max(op, position) AS op, arg_max(after, position) AS after
  FROM recs WHERE ms < (SELECT ms FROM taken) GROUP BY id
), images AS (
  SELECT id, after, true AS old FROM last WHERE op <> 'd'
  UNION ALL
  SELECT DISTINCT ON (id) id, after, false FROM recs WHERE op = 'r' AND ms = (SELECT ms FROM taken)
), typed AS (
  SELECT id, old, {'id': id, 'name': json_extract_string(after, '$.name'), 'phone_number': json_extract_string(after, '$.phone_number'),
    'updated_at': make_timestamp(CAST(json_extract(after, '$.updated_at') AS BIGINT) * 1000)} AS image
  FROM images
)
SELECT id, CASE WHEN b.image IS NULL THEN 'c' WHEN a.image IS NULL THEN 'd' ELSE 'u' END AS op, b.image AS before, a.image AS after
FROM (SELECT * FROM typed WHERE old) b FULL JOIN (SELECT * FROM typed WHERE NOT old) a USING (id)
WHERE b.image IS DISTINCT FROM a.image
"""

_CURRENT_ORDERS = """
, order_records AS (
  SELECT coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS id, op, after, epoch_ms("timestamp") AS arrived,
    [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position
  FROM kept WHERE table_name = 'orders'
)
"""

SALES_LINES = DECODED_FEED + _LINE_IMAGES + _CURRENT_ORDERS + """
, images AS (
  SELECT table_name, coalesce(json_extract_string(after, '$.id'), json_extract_string(before, '$.id')) AS id, op, source_ts_ms,
    [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position, json_merge_patch(after, '{"updated_at": null}')::VARCHAR AS image
  FROM (SELECT DISTINCT ON (table_name, file_no, pos, "row", op, CASE WHEN op = 'r' THEN after END) * FROM kept
        WHERE table_name IN ('products', 'customers', 'store'))
), begun AS (
  SELECT table_name, id, make_timestamp(source_ts_ms * 1000) AS valid_from FROM images
  WINDOW w AS (PARTITION BY table_name, id ORDER BY position)
  QUALIFY op <> 'd' AND (lag(op, 1, 'd') OVER w = 'd' OR lag(image) OVER w IS DISTINCT FROM image)
), placed AS (
  SELECT id, make_timestamp(CAST(json_extract(arg_max(after, position), '$.timestamp') AS BIGINT) * 1000) AS order_ts,
    json_extract_string(arg_max(after, position), '$.customer_id') AS customer_id,
    json_extract_string(arg_max(after, position), '$.store_id') AS store_id
  FROM order_records GROUP BY id HAVING arg_max(op, position) <> 'd'
), valid AS (
  SELECT p.id AS order_id, b.table_name, b.id, coalesce(max(valid_from) FILTER (valid_from <= order_ts), min(valid_from)) AS valid_from
  FROM placed p JOIN lines l ON l.order_id = p.id JOIN begun b
    ON b.id = CASE b.table_name WHEN 'products' THEN product_id WHEN 'customers' THEN customer_id ELSE store_id END
  GROUP BY ALL
)
SELECT l.order_id, l.product_id, l.quantity, l.subtotal, order_ts, vp.valid_from AS product_from, vc.valid_from AS customer_from,
  vs.valid_from AS store_from
FROM lines l JOIN placed p ON p.id = l.order_id
LEFT JOIN valid vp ON vp.order_id = l.order_id AND vp.table_name = 'products' AND vp.id = product_id
LEFT JOIN valid vc ON vc.order_id = l.order_id AND vc.table_name = 'customers'
LEFT JOIN valid vs ON vs.order_id = l.order_id AND vs.table_name = 'store'
"""

# The feed's only snapshot comes first, so lines need no cut at a snapshot here.
RESTATED_DAYS = DECODED_FEED + _CURRENT_ORDERS + """
, closings AS (
  SELECT DISTINCT epoch_ms(CAST(make_timestamp(CAST(json_extract(after, '$.timestamp') AS BIGINT) * 1000) AS DATE) + INTERVAL 1 DAY) AS closes
  FROM order_records WHERE json_extract_string(after, '$.timestamp') IS NOT NULL
  UNION ALL SELECT 9223372036854775807
), known AS (
  SELECT closes, id, arg_max(after, position) AS after FROM order_records JOIN closings ON arrived < closes
  GROUP BY closes, id HAVING arg_max(op, position) <> 'd'
), states AS (
  SELECT closes, id, CAST(json_extract(after, '$.store_id') AS BIGINT) AS store_id,
    CAST(make_timestamp(CAST(json_extract(after, '$.timestamp') AS BIGINT) * 1000) AS DATE) AS order_date
  FROM known WHERE json_extract_string(after, '$.timestamp') IS NOT NULL
), line_records AS (
  SELECT min(epoch_ms("timestamp")) AS arrived, any_value(before) AS before, any_value(after) AS after
  FROM kept WHERE table_name = 'order_details' GROUP BY file_no, pos, "row", op, CASE WHEN op = 'r' THEN after END
), images AS (
  SELECT arrived, after AS image, 1 AS n FROM line_records WHERE after IS NOT NULL
  UNION ALL SELECT arrived, before, -1 FROM line_records WHERE before IS NOT NULL
), counted AS (
  SELECT closes, image, sum(n) AS n FROM images JOIN closings ON arrived < closes GROUP BY closes, image HAVING sum(n) > 0
), revenues AS (
  SELECT closes, json_extract_string(image, '$.order_id') AS id, sum(n * CAST(json_extract(image, '$.subtotal') AS BIGINT)) AS revenue
  FROM counted GROUP BY ALL
)
SELECT store_id, order_date,
  count(*) FILTER (closes < 9223372036854775807) AS orders_at_close,
  CAST(coalesce(sum(revenue) FILTER (closes < 9223372036854775807), 0) AS BIGINT) AS revenue_at_close,
  count(*) FILTER (closes = 9223372036854775807) AS orders_final,
  CAST(coalesce(sum(revenue) FILTER (closes = 9223372036854775807), 0) AS BIGINT) AS revenue_final
FROM states LEFT JOIN revenues USING (closes, id)
WHERE closes = 9223372036854775807 OR closes = epoch_ms(order_date + INTERVAL 1 DAY)
GROUP BY store_id, order_date
"""

# Records before a table's newest snapshot don't count, and equal snapshot records of lines are equal rows.
RENEWED_ORDERS = (DECODED_FEED.replace("FROM change_feed", "FROM (SELECT * FROM change_feed UNION ALL BY NAME SELECT * FROM order_feed)").replace(
    "FROM decoded WHERE status = 'change' AND db = 'shopdb'", """FROM decoded d WHERE status = 'change' AND db = 'shopdb' AND source_ts_ms >= coalesce(
    (SELECT max(source_ts_ms) FROM decoded s WHERE s.op = 'r' AND s.db = 'shopdb' AND s.table_name = d.table_name), 0)""")
    + _LINE_IMAGES.replace("THEN after END", """THEN topic || "partition" || '/' || "offset" END""") + _CURRENT_ORDERS + """
, current_lines AS (SELECT order_id AS id, count(*) AS n, sum(subtotal) AS subtotal FROM lines GROUP BY order_id)
SELECT id, make_timestamp(CAST(json_extract(arg_max(after, position), '$.timestamp') AS BIGINT) * 1000) AS "timestamp",
  json_extract_string(arg_max(after, position), '$.status') AS status,
  coalesce(any_value(n), 0) AS lines, CAST(coalesce(any_value(subtotal), 0) AS BIGINT) AS subtotal
FROM order_records LEFT JOIN current_lines USING (id) GROUP BY id HAVING arg_max(op, position) <> 'd'
""")
