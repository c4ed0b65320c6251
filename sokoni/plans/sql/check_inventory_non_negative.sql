-- Snapshots with a negative quantity.
SELECT * FROM {{fct_inventory_snapshots}}
WHERE coalesce(qty_on_hand < 0, false) OR coalesce(qty_reserved < 0, false) OR coalesce(qty_available < 0, false)
