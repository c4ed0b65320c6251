-- The fourteen daily metrics joined on date.
WITH o AS ({{orders_by_day}}), d AS ({{deliveries_by_day}}), i AS ({{stockouts_by_day}}),
od AS (
  SELECT coalesce(o.metric_date, d.metric_date) AS metric_date,
         o.total_orders, o.gmv, o.net_revenue, o.total_discount, o.total_delivery_fees, o.total_items, o.total_units,
         o.total_gross_margin, o.average_order_value, d.deliveries_delivered, d.deliveries_on_time,
         d.on_time_delivery_rate, d.avg_delivery_minutes
  FROM o FULL OUTER JOIN d ON o.metric_date = d.metric_date)
SELECT coalesce(od.metric_date, i.metric_date) AS metric_date,
       coalesce(total_orders, 0)::BIGINT AS total_orders, coalesce(gmv, 0)::DECIMAL(38,2) AS gmv,
       coalesce(net_revenue, 0)::DECIMAL(38,2) AS net_revenue, coalesce(total_discount, 0)::DECIMAL(38,2) AS total_discount,
       coalesce(total_delivery_fees, 0)::DECIMAL(38,2) AS total_delivery_fees,
       coalesce(total_items, 0)::BIGINT AS total_items, coalesce(total_units, 0)::BIGINT AS total_units,
       coalesce(total_gross_margin, 0)::DECIMAL(38,2) AS total_gross_margin, average_order_value,
       coalesce(deliveries_delivered, 0)::BIGINT AS deliveries_delivered,
       coalesce(deliveries_on_time, 0)::BIGINT AS deliveries_on_time,
       on_time_delivery_rate, avg_delivery_minutes,
       coalesce(i.stockout_products, 0)::BIGINT AS stockout_products
FROM od FULL OUTER JOIN i ON od.metric_date = i.metric_date
