-- Delivery zone dimension: the cleaned zone master.
SELECT * FROM {{stg_ops_zone_master}}
