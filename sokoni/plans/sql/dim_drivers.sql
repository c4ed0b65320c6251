-- One row per normalised driver name.
WITH r AS ({{stg_ops_driver_roster}}),
p AS (SELECT driver_name_raw, phone_e164 FROM (
        SELECT driver_name_raw, phone_e164, row_number() OVER (PARTITION BY driver_name_raw
               ORDER BY roster_date IS NULL, roster_date DESC, phone_e164 DESC) AS rn
        FROM r WHERE phone_e164 IS NOT NULL) WHERE rn = 1),
a AS (SELECT driver_name_raw, count(*)::BIGINT AS roster_assignments,
             count_if(status = 'active')::BIGINT AS active_assignments,
             min(roster_date) AS first_assignment, max(roster_date) AS last_assignment
      FROM r GROUP BY driver_name_raw)
SELECT md5(a.driver_name_raw) AS driver_id, a.driver_name_raw AS driver_name, p.phone_e164,
       roster_assignments, active_assignments, first_assignment, last_assignment
FROM a LEFT JOIN p ON a.driver_name_raw = p.driver_name_raw
