-- One row per plate from the vehicle log.
WITH v AS ({{stg_ops_vehicle_log}}),
c AS (SELECT vehicle_reg, cost_kes FROM (
        SELECT vehicle_reg, cost_kes, row_number() OVER (PARTITION BY vehicle_reg
               ORDER BY last_service_date IS NULL, last_service_date DESC, cost_kes DESC) AS rn
        FROM v WHERE cost_kes IS NOT NULL) WHERE rn = 1),
a AS (SELECT vehicle_reg, max(vehicle_type) AS vehicle_type, count(*)::BIGINT AS service_count,
             min(last_service_date) AS first_service_date, max(last_service_date) AS last_service_date,
             sum(cost_kes)::DECIMAL(38,2) AS total_cost_kes
      FROM v GROUP BY vehicle_reg)
SELECT a.vehicle_reg, vehicle_type, service_count, first_service_date, a.last_service_date,
       c.cost_kes AS last_service_cost_kes, total_cost_kes
FROM a LEFT JOIN c ON a.vehicle_reg = c.vehicle_reg
