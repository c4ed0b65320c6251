-- Delivery attempts and outcomes per driver.
SELECT d.driver_id, (SELECT max(driver_name) FROM driver_register r WHERE r.driver_id = d.driver_id) AS driver_name,
       count(*) AS delivery_attempts,
       count(*) FILTER (delivery_status IN ('delivered', 'delivered_late')) AS completed_deliveries,
       avg(on_time_flag::INT) FILTER (delivery_status IN ('delivered', 'delivered_late')) AS on_time_rate,
       avg(delivery_minutes) FILTER (delivery_status IN ('delivered', 'delivered_late')) AS avg_delivery_minutes
FROM {{int_delivery_times}} d GROUP BY d.driver_id
