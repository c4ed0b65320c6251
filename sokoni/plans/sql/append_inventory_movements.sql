-- Appending the snapshot dates in increasing batches gives the full movements model.
SELECT * FROM {{int_inventory_movements}}
