-- The cleaned vehicle log.
WITH t AS (
  SELECT export_id, row_idx, upper(regexp_replace(regexp_replace(vehicle_reg, '^\s+|\s+$', '', 'g'), '[^A-Za-z0-9]', '', 'g')) AS vehicle_reg,
         description, regexp_replace(description, '^\s+|\s+$', '', 'g') AS description_raw, regexp_replace(last_service, '^\s+|\s+$', '', 'g') AS d, regexp_replace(cost, '^\s+|\s+$', '', 'g') AS c,
         regexp_replace(remarks, '^\s+|\s+$', '', 'g') AS r
  FROM ({{ingest_vehicle_tab}}))
SELECT export_id, row_idx, vehicle_reg,
       CASE WHEN contains(lower(description), 'hiace') THEN 'Toyota Hiace'
            WHEN contains(lower(description), 'npr') THEN 'Isuzu NPR'
            WHEN contains(lower(description), 'canter') THEN 'Mitsubishi Canter'
            WHEN contains(lower(description), 'nv200') THEN 'Nissan NV200'
            WHEN contains(lower(description), 'probox') THEN 'Toyota Probox'
            WHEN contains(lower(description), 'carry') THEN 'Suzuki Carry'
            ELSE 'Unknown' END AS vehicle_type,
       description_raw,
       CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}') THEN try_strptime(substr(d, 1, 10), '%Y-%m-%d')::DATE
            WHEN regexp_matches(d, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(d, '%d/%m/%Y')::DATE
            WHEN regexp_matches(d, '^[A-Za-z]+ \d{1,2}$') THEN coalesce(try_strptime(d || ' 2026', '%b %d %Y'),
                                                                 try_strptime(d || ' 2026', '%B %d %Y'))::DATE
            WHEN regexp_matches(d, '^\d{2}-\d{2}-\d{2}$') THEN try_strptime(substr(d, 1, 6) ||
                 CASE WHEN substr(d, 7, 2)::INT >= 69 THEN '19' ELSE '20' END || substr(d, 7, 2), '%d-%m-%Y')::DATE
       END AS last_service_date,
       CASE WHEN c <> '' THEN TRY_CAST(
            CASE WHEN regexp_matches(c, '[Kk]$') THEN TRY_CAST(regexp_replace(c, '[^0-9.]', '', 'g') AS DECIMAL(38,9)) * 1000
                 ELSE TRY_CAST(regexp_replace(c, '[^0-9.]', '', 'g') AS DECIMAL(38,9)) END AS DECIMAL(18,2)) END AS cost_kes,
       CASE WHEN r = '' THEN NULL ELSE r END AS remarks
FROM t WHERE vehicle_reg <> '' AND NOT starts_with(vehicle_reg, 'VEHICLE')
