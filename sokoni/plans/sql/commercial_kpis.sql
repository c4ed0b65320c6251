-- Commercial KPIs over the 90-day window.
SELECT coalesce(sum(gmv)::DOUBLE, 0.0) AS total_gmv, coalesce(sum(net_revenue)::DOUBLE, 0.0) AS total_net_revenue,
       avg(average_order_value) AS avg_order_value, coalesce(sum(total_units), 0)::BIGINT AS total_units
FROM {{daily_metrics_window}}
