-- Values outside their allowed lists in the cleaned tabs.
SELECT 'stg_ops_zone_master' AS table_name, 'county' AS column_name, county AS value, count(*)::BIGINT AS rows
FROM {{stg_ops_zone_master}} WHERE county IS NOT NULL AND county NOT IN ('Nairobi', 'Kiambu') GROUP BY county
UNION ALL
SELECT 'stg_ops_driver_roster', 'status', status, count(*) FROM {{stg_ops_driver_roster}}
WHERE status IS NOT NULL AND status NOT IN ('active', 'on_leave', 'sick', 'unknown') GROUP BY status
UNION ALL
SELECT 'stg_ops_vehicle_log', 'vehicle_type', vehicle_type, count(*) FROM {{stg_ops_vehicle_log}}
WHERE vehicle_type IS NOT NULL AND vehicle_type NOT IN ('Toyota Hiace', 'Isuzu NPR', 'Mitsubishi Canter', 'Nissan NV200',
                                                        'Toyota Probox', 'Suzuki Carry', 'Unknown') GROUP BY vehicle_type
