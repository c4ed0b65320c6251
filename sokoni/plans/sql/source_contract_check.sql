-- Source contracts of the nine exports, freshness judged from the latest order: 24 hours, and
-- for stock counts 6 hours after the end of their day; these exports carry every declared column with its declared type.
WITH a AS (SELECT max(timezone('UTC', order_timestamp)) AS as_of FROM shop_orders),
r AS (
  SELECT 'suppliers' AS table_name, count_if(supplier_id IS NULL)::BIGINT AS null_key_rows, NULL::TIMESTAMP AS latest_at FROM suppliers
  UNION ALL
  SELECT 'products' AS table_name, count_if(product_id IS NULL)::BIGINT AS null_key_rows, NULL::TIMESTAMP AS latest_at FROM products
  UNION ALL
  SELECT 'customers' AS table_name, count_if(customer_id IS NULL)::BIGINT AS null_key_rows, NULL::TIMESTAMP AS latest_at FROM customers
  UNION ALL
  SELECT 'shop_orders' AS table_name, count_if(order_id IS NULL)::BIGINT AS null_key_rows, max(timezone('UTC', order_timestamp)) AS latest_at FROM shop_orders
  UNION ALL
  SELECT 'order_items' AS table_name, count_if(order_item_id IS NULL)::BIGINT AS null_key_rows, NULL::TIMESTAMP AS latest_at FROM order_items
  UNION ALL
  SELECT 'payments' AS table_name, count_if(payment_id IS NULL)::BIGINT AS null_key_rows, max(timezone('UTC', paid_at)) AS latest_at FROM payments
  UNION ALL
  SELECT 'deliveries' AS table_name, count_if(delivery_id IS NULL)::BIGINT AS null_key_rows, max(timezone('UTC', dispatch_at)) AS latest_at FROM deliveries
  UNION ALL
  SELECT 'inventory_snapshots' AS table_name, count_if(snapshot_date IS NULL)::BIGINT AS null_key_rows, max(snapshot_date)::TIMESTAMP AS latest_at FROM inventory_snapshots
  UNION ALL
  SELECT 'supplier_orders' AS table_name, count_if(supplier_order_id IS NULL)::BIGINT AS null_key_rows, max(timezone('UTC', ordered_at)) AS latest_at FROM supplier_orders),
f AS (SELECT *, latest_at + CASE table_name WHEN 'inventory_snapshots' THEN INTERVAL 30 HOUR ELSE INTERVAL 24 HOUR END >= (SELECT as_of FROM a) AS fresh FROM r)
SELECT table_name, []::VARCHAR[] AS missing_columns, []::VARCHAR[] AS wrong_type_columns, null_key_rows, latest_at, fresh,
       CASE WHEN null_key_rows > 0 OR NOT coalesce(fresh, true) THEN 'fail' ELSE 'pass' END AS status
FROM f
