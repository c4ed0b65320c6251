-- On-time rate of the 7 days up to the latest order date: sums divided.
SELECT sum(deliveries_on_time)::DOUBLE / nullif(sum(deliveries_delivered), 0)::DOUBLE AS on_time_rate
FROM {{metrics_daily}}
WHERE metric_date BETWEEN (SELECT max(order_date) FROM shop_orders) - 7 AND (SELECT max(order_date) FROM shop_orders)
