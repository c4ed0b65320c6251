-- Daily metrics over completed deliveries.
SELECT CAST(delivered_at AS DATE) AS metric_date, count(*)::BIGINT AS deliveries_delivered,
       count_if(on_time_flag)::BIGINT AS deliveries_on_time,
       count_if(on_time_flag)::DOUBLE / count(*)::DOUBLE AS on_time_delivery_rate,
       avg(delivery_minutes::DOUBLE) AS avg_delivery_minutes
FROM {{fct_deliveries}} WHERE delivery_status IN ('delivered', 'delivered_late')
GROUP BY 1
