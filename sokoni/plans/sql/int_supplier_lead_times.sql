-- Purchase orders with lead days and fill rate.
SELECT supplier_order_id, supplier_id, product_id, ordered_qty, received_qty, ordered_at, received_at,
       (CAST(received_at AS DATE) - CAST(ordered_at AS DATE))::BIGINT AS actual_lead_days,
       CASE WHEN ordered_qty = 0 THEN NULL ELSE received_qty::DOUBLE / ordered_qty::DOUBLE END AS fill_rate
FROM {{stg_supplier_orders}}
