-- Deliveries with the ZN zone prefix rewritten to Z.
SELECT delivery_id, order_id, timezone('UTC', dispatch_at) AS dispatch_at, timezone('UTC', delivered_at) AS delivered_at,
       timezone('UTC', promised_at) AS promised_at, delivery_status, driver_id,
       CASE WHEN starts_with(zone_id, 'ZN') THEN 'Z' || substr(zone_id, 3) ELSE zone_id END AS zone_id
FROM deliveries
