-- NULL counts of the ids and required foreign keys.
WITH c AS (
  SELECT 'stg_suppliers' AS table_name, 'supplier_id' AS column_name, count_if(supplier_id IS NULL) AS n, 1 AS o FROM suppliers
  UNION ALL SELECT 'stg_products', 'product_id', count_if(product_id IS NULL), 2 FROM products
  UNION ALL SELECT 'stg_customers', 'customer_id', count_if(customer_id IS NULL), 3 FROM customers
  UNION ALL SELECT 'stg_orders', 'order_id', count_if(order_id IS NULL), 4 FROM shop_orders
  UNION ALL SELECT 'stg_order_items', 'order_item_id', count_if(order_item_id IS NULL), 5 FROM order_items
  UNION ALL SELECT 'stg_payments', 'payment_id', count_if(payment_id IS NULL), 6 FROM payments
  UNION ALL SELECT 'stg_deliveries', 'delivery_id', count_if(delivery_id IS NULL), 7 FROM deliveries
  UNION ALL SELECT 'stg_supplier_orders', 'supplier_order_id', count_if(supplier_order_id IS NULL), 8 FROM supplier_orders
  UNION ALL SELECT 'stg_products', 'supplier_id', count_if(supplier_id IS NULL), 9 FROM products
  UNION ALL SELECT 'stg_orders', 'customer_id', count_if(customer_id IS NULL), 10 FROM shop_orders
  UNION ALL SELECT 'stg_order_items', 'order_id', count_if(order_id IS NULL), 11 FROM order_items
  UNION ALL SELECT 'stg_order_items', 'product_id', count_if(product_id IS NULL), 12 FROM order_items
  UNION ALL SELECT 'stg_payments', 'order_id', count_if(order_id IS NULL), 13 FROM payments
  UNION ALL SELECT 'stg_deliveries', 'order_id', count_if(order_id IS NULL), 14 FROM deliveries
  UNION ALL SELECT 'stg_inventory_snapshots', 'product_id', count_if(product_id IS NULL), 15 FROM inventory_snapshots
  UNION ALL SELECT 'stg_supplier_orders', 'supplier_id', count_if(supplier_id IS NULL), 16 FROM supplier_orders
  UNION ALL SELECT 'stg_supplier_orders', 'product_id', count_if(product_id IS NULL), 17 FROM supplier_orders)
SELECT table_name, column_name, n::BIGINT AS null_rows, CASE WHEN n > 0 THEN 'fail' ELSE 'pass' END AS status
FROM c ORDER BY o
