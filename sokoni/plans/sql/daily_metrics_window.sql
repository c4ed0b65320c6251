-- Daily metrics of the 90 days up to the latest order date, with no upper bound.
SELECT * FROM {{metrics_daily}}
WHERE metric_date >= (SELECT max(order_date) FROM shop_orders) - 90
ORDER BY metric_date
