-- Orders with totals of their lines; zeros for orders without lines.
WITH o AS (
  SELECT order_id, customer_id, order_date, timezone('UTC', order_timestamp) AS order_timestamp, order_status, channel, delivery_zone_id, warehouse_id,
         gross_amount::DECIMAL(18,2) AS gross_amount, discount_amount::DECIMAL(18,2) AS discount_amount,
         delivery_fee::DECIMAL(18,2) AS delivery_fee, net_revenue::DECIMAL(18,2) AS net_revenue
  FROM shop_orders),
i AS (
  SELECT order_id, count(*)::BIGINT AS item_count, sum(quantity)::BIGINT AS total_quantity,
         sum(line_total::DECIMAL(18,2))::DECIMAL(38,2) AS items_subtotal,
         coalesce(sum(quantity * unit_cost::DECIMAL(18,2)), 0)::DECIMAL(38,2) AS items_cost
  FROM order_items GROUP BY order_id)
SELECT o.*, coalesce(i.item_count, 0)::BIGINT AS item_count, coalesce(i.total_quantity, 0)::BIGINT AS total_quantity,
       coalesce(i.items_subtotal, 0)::DECIMAL(38,2) AS items_subtotal, coalesce(i.items_cost, 0)::DECIMAL(38,2) AS items_cost,
       (coalesce(i.items_subtotal, 0) - coalesce(i.items_cost, 0))::DECIMAL(38,2) AS gross_margin
FROM o LEFT JOIN i USING (order_id)
