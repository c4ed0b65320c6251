-- Roster zones matching no zone name, with their row counts.
SELECT zone_raw, count(*)::BIGINT AS roster_rows FROM {{stg_ops_driver_roster}} WHERE zone_unknown_flag GROUP BY zone_raw
