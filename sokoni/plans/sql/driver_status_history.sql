-- Periods of equal status per driver.
WITH d AS (SELECT driver_name_raw AS driver_name, roster_date, status FROM ({{stg_ops_driver_roster}}) WHERE roster_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY driver_name_raw, roster_date ORDER BY export_id DESC, row_idx DESC) = 1),
c AS (SELECT *, coalesce(status IS DISTINCT FROM lag(status) OVER w, true)::INT AS new FROM d WINDOW w AS (PARTITION BY driver_name ORDER BY roster_date)),
g AS (SELECT *, sum(new) OVER (PARTITION BY driver_name ORDER BY roster_date) AS period FROM c),
p AS (SELECT driver_name, period, any_value(status) AS status, min(roster_date) AS valid_from, count(*) AS rostered_days FROM g GROUP BY ALL)
SELECT md5(driver_name) AS driver_id, driver_name, status, valid_from,
       lead(valid_from) OVER (PARTITION BY driver_name ORDER BY period) - 1 AS valid_to, rostered_days
FROM p
