-- Key values occurring more than once in the staged tables.
SELECT 'stg_suppliers' AS table_name, 'supplier_id' AS key_column, supplier_id AS key_value, count(*)::BIGINT AS occurrences FROM suppliers WHERE supplier_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_products', 'product_id', product_id, count(*) FROM products WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_customers', 'customer_id', customer_id, count(*) FROM customers WHERE customer_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_orders', 'order_id', order_id, count(*) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_order_items', 'order_item_id', order_item_id, count(*) FROM order_items WHERE order_item_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_payments', 'payment_id', payment_id, count(*) FROM payments WHERE payment_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_deliveries', 'delivery_id', delivery_id, count(*) FROM deliveries WHERE delivery_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_supplier_orders', 'supplier_order_id', supplier_order_id, count(*) FROM supplier_orders WHERE supplier_order_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
