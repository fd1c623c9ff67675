"""Reference SQL (DuckDB dialect) for the copy of the customer table, used to test it."""

from brewline.plans.change_feed_sql import DECODED_FEED

COPIED_CUSTOMERS = DECODED_FEED.replace("FROM change_feed", "FROM customer_feed") + """
, changes AS (
  SELECT coalesce(CAST(json_extract(after, '$.id') AS BIGINT), CAST(json_extract(before, '$.id') AS BIGINT)) AS id,
    op, after, source_ts_ms, [file_no, pos, "row", CASE WHEN op = 'r' THEN 0 ELSE 1 END] AS position
  FROM kept WHERE table_name = 'customers' AND source_ts_ms > (SELECT min(range_start) FROM customer_reads)
), last AS (
  SELECT id, arg_max(struct_pack(op, after, source_ts_ms), position) AS c FROM changes WHERE id IS NOT NULL GROUP BY id
), reads AS (
  SELECT * FROM customer_reads WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY range_start DESC, read_id DESC) = 1
), joined AS (
  SELECT *, r.id IS NULL OR coalesce(c.source_ts_ms > range_start, false) AS changed FROM reads r FULL JOIN last USING (id)
)
SELECT id, CASE WHEN changed THEN json_extract_string(c.after, '$.name') ELSE name END AS name,
  CASE WHEN changed THEN json_extract_string(c.after, '$.phone_number') ELSE phone_number END AS phone_number,
  CASE WHEN changed THEN make_timestamp(CAST(json_extract(c.after, '$.updated_at') AS BIGINT) * 1000) ELSE updated_at END AS updated_at,
  CASE WHEN changed THEN 'change' ELSE 'read' END AS origin
FROM joined WHERE NOT (changed AND c.op = 'd')
"""
