-- Foreign-key values without a parent row.
WITH rel AS (
  SELECT 'stg_products' AS child_table, 'supplier_id' AS child_column, 'stg_suppliers' AS parent_table, supplier_id AS key_value
    FROM products WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
  UNION ALL SELECT 'stg_orders', 'customer_id', 'stg_customers', customer_id FROM shop_orders
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'stg_order_items', 'order_id', 'stg_orders', order_id FROM order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'stg_order_items', 'product_id', 'stg_products', product_id FROM order_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'stg_payments', 'order_id', 'stg_orders', order_id FROM payments
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'stg_deliveries', 'order_id', 'stg_orders', order_id FROM deliveries
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'stg_inventory_snapshots', 'product_id', 'stg_products', product_id FROM inventory_snapshots
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'stg_supplier_orders', 'supplier_id', 'stg_suppliers', supplier_id FROM supplier_orders
    WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
  UNION ALL SELECT 'stg_supplier_orders', 'product_id', 'stg_products', product_id FROM supplier_orders
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
SELECT child_table, child_column, parent_table, key_value, count(*)::BIGINT AS child_rows FROM rel GROUP BY ALL
