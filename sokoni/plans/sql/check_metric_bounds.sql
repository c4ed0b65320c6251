-- Daily metric rows outside their valid ranges.
SELECT * FROM {{metrics_daily}}
WHERE coalesce(gmv < 0 OR net_revenue < 0 OR total_orders < 0 OR total_items < 0, false)
   OR coalesce(average_order_value < 0, false)
   OR coalesce(on_time_delivery_rate < 0 OR on_time_delivery_rate > 1, false)
   OR coalesce(avg_delivery_minutes < 0, false) OR coalesce(stockout_products < 0, false)
   OR coalesce(deliveries_delivered > 0 AND deliveries_on_time > deliveries_delivered, false)
