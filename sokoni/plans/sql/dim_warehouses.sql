-- Distinct warehouses seen on orders.
SELECT DISTINCT warehouse_id, warehouse_id AS warehouse_name FROM shop_orders
