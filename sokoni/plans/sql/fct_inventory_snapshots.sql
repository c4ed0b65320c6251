-- Inventory fact.
SELECT * FROM {{int_inventory_movements}}
