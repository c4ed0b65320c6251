-- Daily count of stocked-out snapshot rows.
SELECT snapshot_date AS metric_date, count_if(stockout_flag)::BIGINT AS stockout_products
FROM {{fct_inventory_snapshots}} GROUP BY 1
