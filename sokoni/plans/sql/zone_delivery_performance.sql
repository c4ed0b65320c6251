-- Completed deliveries per zone and week of arrival, with the zone's name.
WITH d AS (SELECT * FROM {{fct_deliveries}} WHERE delivery_status IN ('delivered', 'delivered_late')),
a AS (SELECT zone_id, date_trunc('week', delivered_at)::DATE AS week, count(*)::BIGINT AS deliveries_delivered,
             count_if(on_time_flag)::BIGINT AS deliveries_on_time, avg(delivery_minutes::DOUBLE) AS avg_delivery_minutes
      FROM d GROUP BY 1, 2)
SELECT a.zone_id, z.zone_name, z.county, a.week, deliveries_delivered, deliveries_on_time,
       deliveries_on_time::DOUBLE / deliveries_delivered::DOUBLE AS on_time_delivery_rate, avg_delivery_minutes
FROM a LEFT JOIN {{dim_delivery_zones}} z ON a.zone_id = z.zone_id
