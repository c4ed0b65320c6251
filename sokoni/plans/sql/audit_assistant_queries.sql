-- Verdict on each logged statement against the three governed views.
WITH q AS (
  SELECT query_id, lower(regexp_replace(regexp_replace(coalesce(sql, ''), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS s
  FROM assistant_queries),
n AS (SELECT *, regexp_extract_all(s, '(?:from|join)\s+([`\pL\pN_.-]+)', 1) AS names FROM q),
b AS (
  SELECT *, list_filter(list_transform(names, lambda x: string_split(replace(x, '`', ''), '.')[-1]),
                        lambda p: p NOT IN ('ai_daily_metrics', 'ai_customers_summary', 'ai_products_summary'))[1] AS bad
  FROM n),
v AS (
  SELECT query_id, bad,
         CASE WHEN NOT starts_with(s, 'select') THEN 'not_select'
              WHEN contains(regexp_replace(s, ';+$', ''), ';') THEN 'multiple_statements'
              WHEN len(names) = 0 THEN 'no_table'
              WHEN bad IS NOT NULL THEN 'table_not_allowed' END AS reason
  FROM b)
SELECT query_id, reason IS NULL AS is_safe, reason, CASE WHEN reason = 'table_not_allowed' THEN bad END AS bad_table FROM v
