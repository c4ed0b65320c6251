-- Days found only in the active roster or only in the deliveries.
WITH n AS (SELECT DISTINCT driver_id, lower(trim(regexp_replace(driver_name, '\s+', ' ', 'g'))) AS name FROM driver_register
           WHERE trim(driver_name) <> ''),
r AS (SELECT DISTINCT n.driver_id, s.roster_date AS work_date FROM ({{stg_ops_driver_roster}}) s
      JOIN n ON n.name = lower(trim(regexp_replace(s.driver_name_raw, '\s+', ' ', 'g')))
      WHERE s.status = 'active' AND s.roster_date BETWEEN (SELECT min(dispatch_at)::DATE FROM deliveries) AND (SELECT max(dispatch_at)::DATE FROM deliveries)),
d AS (SELECT driver_id, dispatch_at::DATE AS work_date, count(*) AS attempts FROM deliveries
      WHERE driver_id IN (SELECT driver_id FROM n) GROUP BY ALL)
SELECT driver_id, work_date, 'not_rostered' AS finding, attempts AS delivery_attempts FROM d ANTI JOIN r USING (driver_id, work_date)
UNION ALL SELECT driver_id, work_date, 'no_deliveries', 0 FROM r ANTI JOIN d USING (driver_id, work_date)
