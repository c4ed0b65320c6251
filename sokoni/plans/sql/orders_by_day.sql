-- Daily metrics over delivered orders.
SELECT order_date AS metric_date, count(*)::BIGINT AS total_orders,
       sum(gross_amount)::DECIMAL(38,2) AS gmv, sum(net_revenue)::DECIMAL(38,2) AS net_revenue,
       sum(discount_amount)::DECIMAL(38,2) AS total_discount, sum(delivery_fee)::DECIMAL(38,2) AS total_delivery_fees,
       sum(item_count)::BIGINT AS total_items, sum(total_quantity)::BIGINT AS total_units,
       sum(gross_margin)::DECIMAL(38,2) AS total_gross_margin,
       sum(net_revenue)::DOUBLE / count(*)::DOUBLE AS average_order_value
FROM {{fct_orders}} WHERE order_status = 'delivered'
GROUP BY order_date
