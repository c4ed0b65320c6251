-- Sanitised, distinct column names of every header cell, assigned left to right.
WITH RECURSIVE l AS (SELECT DISTINCT ON (export_id, tab, row_idx) * FROM sheet_rows),
h AS (
  SELECT export_id, tab, cells,
         list_transform(cells, lambda c: coalesce(nullif(regexp_replace(regexp_replace(lower(
           regexp_replace(c, '^\s+|\s+$', '', 'g')), '[^a-z0-9_]', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'col')) AS base
  FROM l WHERE row_idx = CASE WHEN tab = 'Zone Master' THEN 2 ELSE 0 END),
r AS (
  SELECT export_id, tab, 0 AS i, []::VARCHAR[] AS used FROM h
  UNION ALL
  SELECT r.export_id, r.tab, r.i + 1,
         list_append(r.used, CASE WHEN NOT list_contains(r.used, h.base[r.i + 1]) THEN h.base[r.i + 1]
           ELSE list_filter(list_transform(range(2, len(r.used) + 3), lambda k: h.base[r.i + 1] || '_' || k::VARCHAR),
                            lambda c: NOT list_contains(r.used, c))[1] END)
  FROM r JOIN h ON r.export_id = h.export_id AND r.tab = h.tab
  WHERE r.i < len(h.base)),
done AS (
  SELECT h.export_id, h.tab, h.cells, r.used
  FROM r JOIN h ON r.export_id = h.export_id AND r.tab = h.tab AND r.i = len(h.base)),
pos AS (SELECT *, unnest(range(1, len(cells) + 1)) AS p FROM done)
SELECT export_id, tab, (p - 1)::BIGINT AS position, cells[p] AS raw_name, used[p] AS column_name FROM pos
