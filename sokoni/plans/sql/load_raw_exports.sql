-- Every export loads, with its row count, in load order.
SELECT 'suppliers' AS table_name, 'loaded' AS status, (SELECT count(*) FROM suppliers)::BIGINT AS row_count
UNION ALL SELECT 'products', 'loaded', (SELECT count(*) FROM products)
UNION ALL SELECT 'customers', 'loaded', (SELECT count(*) FROM customers)
UNION ALL SELECT 'orders', 'loaded', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'order_items', 'loaded', (SELECT count(*) FROM order_items)
UNION ALL SELECT 'payments', 'loaded', (SELECT count(*) FROM payments)
UNION ALL SELECT 'deliveries', 'loaded', (SELECT count(*) FROM deliveries)
UNION ALL SELECT 'inventory_snapshots', 'loaded', (SELECT count(*) FROM inventory_snapshots)
UNION ALL SELECT 'supplier_orders', 'loaded', (SELECT count(*) FROM supplier_orders)
