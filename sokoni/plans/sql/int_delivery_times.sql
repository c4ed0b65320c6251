-- Delivery attempts with elapsed minutes and the on-time flag.
SELECT delivery_id, order_id, dispatch_at, delivered_at, promised_at, delivery_status, driver_id, zone_id,
       trunc(epoch(delivered_at - dispatch_at) / 60)::BIGINT AS delivery_minutes,
       trunc(epoch(delivered_at - promised_at) / 60)::BIGINT AS minutes_vs_promise,
       coalesce(delivered_at <= promised_at, false) AS on_time_flag
FROM {{stg_deliveries}}
