-- Snapshots with the previous on-hand quantity per product and warehouse.
SELECT snapshot_date, product_id, warehouse_id, qty_on_hand, qty_reserved, qty_available,
       lag(qty_on_hand) OVER w AS prev_qty_on_hand,
       qty_on_hand - lag(qty_on_hand) OVER w AS qty_change_day,
       coalesce(qty_available <= 0, false) AS stockout_flag
FROM inventory_snapshots
WINDOW w AS (PARTITION BY product_id, warehouse_id
             ORDER BY snapshot_date ASC NULLS FIRST, qty_on_hand ASC NULLS FIRST,
                      qty_reserved ASC NULLS FIRST, qty_available ASC NULLS FIRST)
