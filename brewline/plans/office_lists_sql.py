"""Reference SQL (DuckDB dialect) for the comparison of office lists, used to test it."""

_FIELD = '("(?:[^"]|"")*"|[^,]*)'
_RECORD = f"^{_FIELD}(?:,{_FIELD})?(?:,{_FIELD})?(?:,{_FIELD})?"


def _value(group: int) -> str:
    field = f"regexp_extract(record, '{_RECORD}', {group}, 's')"
    text = f"""if(starts_with({field}, '"'), replace({field}[2:-2], '""', '"'), {field})"""
    return f"CASE WHEN {text} NOT IN ('', 'NULL', '\\N') THEN {text} END"


OFFICE_LIST_CHANGES = f"""
WITH lines AS (
  SELECT path, line_no, line_id, regexp_replace(line, '\\r$', '') AS text,
    length(line) - length(replace(line, '"', '')) AS quotes
  FROM office_files
), begun AS (
  SELECT *, (sum(quotes) OVER w - quotes) % 2 = 0 AS begins FROM lines
  WINDOW w AS (PARTITION BY path ORDER BY line_no, line_id)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY path ORDER BY line_no, line_id) AS n FROM begun
), records AS (
  SELECT path, n, string_agg(text, chr(10) ORDER BY line_no, line_id) AS record FROM numbered GROUP BY path, n HAVING n > 1
), fields AS (
  SELECT path, n, {_value(1)} AS id, {_value(2)} AS name, {_value(3)} AS phone_number, {_value(4)} AS tier FROM records
), lists AS (
  SELECT path, id, arg_min(struct_pack(name, phone_number, tier), n) AS v FROM fields WHERE id IS NOT NULL GROUP BY path, id
), files AS (
  SELECT path, lead(path) OVER (PARTITION BY regexp_replace(path, '/[^/]*$', '') ORDER BY min(arrived_at), path) AS next
  FROM office_files GROUP BY path
), before AS (
  SELECT next AS path, id, v FROM lists JOIN files USING (path) WHERE next IS NOT NULL
)
SELECT path, id, CASE WHEN b.v IS NULL THEN 'c' WHEN l.v IS NULL THEN 'd' ELSE 'u' END AS op,
  l.v.name AS name, l.v.phone_number AS phone_number, l.v.tier AS tier
FROM lists l FULL JOIN before b USING (path, id)
WHERE l.v IS DISTINCT FROM b.v
"""
