-- Typed staging of inventory snapshots.
SELECT snapshot_date, product_id, warehouse_id, qty_on_hand, qty_reserved, qty_available FROM inventory_snapshots
