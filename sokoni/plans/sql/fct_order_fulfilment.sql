-- Payment, dispatch and delivery times of each order.
WITH o AS (SELECT order_id, min(order_timestamp) AS ordered_at FROM {{stg_orders}} GROUP BY order_id),
     p AS (SELECT order_id, min(paid_at) AS paid_at FROM {{stg_payments}} WHERE status = 'paid' GROUP BY order_id),
     d AS (SELECT order_id, min(dispatch_at) AS dispatched_at, count(*) AS n,
                  min(delivered_at) FILTER (delivery_status IN ('delivered', 'delivered_late')) AS delivered_at
           FROM {{stg_deliveries}} GROUP BY order_id)
SELECT o.order_id, ordered_at, paid_at, dispatched_at, delivered_at, coalesce(n, 0) AS delivery_attempts,
       trunc(epoch(delivered_at - ordered_at) / 60)::BIGINT AS minutes_to_door
FROM o LEFT JOIN p USING (order_id) LEFT JOIN d USING (order_id)
