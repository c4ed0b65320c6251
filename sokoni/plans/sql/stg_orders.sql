-- Typed staging of orders: money as exact cents.
SELECT order_id, customer_id, order_date, timezone('UTC', order_timestamp) AS order_timestamp, order_status, channel,
       delivery_zone_id, warehouse_id,
       gross_amount::DECIMAL(18,2) AS gross_amount, discount_amount::DECIMAL(18,2) AS discount_amount,
       delivery_fee::DECIMAL(18,2) AS delivery_fee, net_revenue::DECIMAL(18,2) AS net_revenue
FROM shop_orders
