-- The cleaned driver roster, with zones unknown to the zone master flagged.
WITH z AS ({{stg_ops_zone_master}}),
t AS (
  SELECT export_id, row_idx, regexp_replace(date, '^\s+|\s+$', '', 'g') AS d, lower(regexp_replace(driver_name, '^\s+|\s+$', '', 'g')) AS driver_name_raw,
         regexp_replace(phone, '^\s+|\s+$', '', 'g') AS p, upper(regexp_replace(zone, '^\s+|\s+$', '', 'g')) AS zone_raw, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st
  FROM ({{ingest_roster_tab}})),
u AS (SELECT *, regexp_replace(p, '[^0-9]', '', 'g') AS digits FROM t)
SELECT export_id, row_idx,
       CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}') THEN try_strptime(substr(d, 1, 10), '%Y-%m-%d')::DATE
            WHEN regexp_matches(d, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(d, '%d/%m/%Y')::DATE
            WHEN regexp_matches(d, '^[A-Za-z]+ \d{1,2}$') THEN coalesce(try_strptime(d || ' 2026', '%b %d %Y'),
                                                                 try_strptime(d || ' 2026', '%B %d %Y'))::DATE
       END AS roster_date,
       driver_name_raw,
       CASE WHEN starts_with(p, '+2540') THEN NULL
            WHEN regexp_matches(digits, '^254\d{9}$') THEN '+' || digits
            WHEN regexp_matches(digits, '^0\d{9}$') THEN '+254' || substr(digits, 2)
            WHEN regexp_matches(digits, '^[17]\d{8}$') THEN '+254' || digits END AS phone_e164,
       zone_raw,
       CASE WHEN st = 'on leave' THEN 'on_leave' WHEN st = '' THEN 'unknown' ELSE st END AS status,
       NOT EXISTS (SELECT 1 FROM z WHERE upper(z.zone_name) = upper(u.zone_raw)) AS zone_unknown_flag
FROM u WHERE driver_name_raw <> ''
