-- Deliveries dispatched before the order or delivered before dispatch.
SELECT d.delivery_id, d.order_id, o.order_timestamp, d.dispatch_at, d.delivered_at
FROM {{stg_deliveries}} d JOIN {{stg_orders}} o ON d.order_id = o.order_id
WHERE coalesce(d.dispatch_at < o.order_timestamp, false) OR coalesce(d.delivered_at < d.dispatch_at, false)
