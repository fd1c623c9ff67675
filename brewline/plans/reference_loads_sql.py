"""Reference SQL (DuckDB dialect) for the key check on customer files."""

ENFORCE_PRIMARY_KEY = r"""
WITH files AS (
  SELECT path, min(line_no) AS header_no FROM landing_files
  WHERE starts_with(path, 'export/customers_') GROUP BY path
), raw AS (
  SELECT l.line_id,
    regexp_extract(regexp_replace(l.line, '\r$', ''), '^("(?:[^"]|"")*"|[^,]*)', 1) AS first_field
  FROM landing_files l JOIN files USING (path)
  WHERE starts_with(l.path, 'export/customers_') AND l.line_no <> files.header_no
), unquoted AS (
  SELECT line_id,
    CASE WHEN length(first_field) >= 2 AND starts_with(first_field, '"') AND ends_with(first_field, '"')
         THEN replace(substr(first_field, 2, length(first_field) - 2), '""', '"')
         ELSE first_field END AS v
  FROM raw
), keyed AS (
  SELECT line_id, v AS key_text FROM unquoted WHERE v NOT IN ('', 'NULL', '\N')
), firsts AS (
  SELECT key_text, min(line_id) AS first_line FROM keyed GROUP BY key_text
), stored AS (
  SELECT DISTINCT CAST(id AS VARCHAR) AS key_text FROM members
)
SELECT k.line_id, k.key_text,
  s.key_text IS NULL AND k.line_id = f.first_line AS kept,
  CASE WHEN s.key_text IS NULL THEN f.first_line END AS winner
FROM keyed k JOIN firsts f USING (key_text) LEFT JOIN stored s USING (key_text)
"""
