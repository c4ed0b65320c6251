-- The ten release checks on raw orders and inventory.
WITH o AS (SELECT count(*)::DOUBLE AS n, count_if(order_id IS NULL)::DOUBLE AS missing, min(net_revenue) AS mn,
                  min(gross_amount) AS mg, min(discount_amount) AS md FROM shop_orders),
d AS (SELECT count(*)::DOUBLE AS dup FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                                           GROUP BY order_id HAVING count(*) > 1)),
i AS (SELECT count(*)::DOUBLE AS n, count_if(product_id IS NULL)::DOUBLE AS missing, min(qty_on_hand)::DOUBLE AS mq
      FROM inventory_snapshots)
SELECT 'orders' AS table_name, 'row_count_positive' AS check_name, o.n AS value, CASE WHEN o.n = 0 THEN 'fail' ELSE 'pass' END AS status FROM o
UNION ALL SELECT 'orders', 'duplicate_order_id', d.dup, CASE WHEN d.dup > 0 THEN 'fail' ELSE 'pass' END FROM d
UNION ALL SELECT 'orders', 'missing_order_id', o.missing, CASE WHEN o.missing > 0 THEN 'fail' ELSE 'pass' END FROM o
UNION ALL SELECT 'orders', 'min_net_revenue', o.mn, CASE WHEN o.mn < 0 THEN 'fail' ELSE 'pass' END FROM o
UNION ALL SELECT 'orders', 'min_gross_amount', o.mg, CASE WHEN o.mg < 0 THEN 'fail' ELSE 'pass' END FROM o
UNION ALL SELECT 'orders', 'min_discount_amount', o.md, CASE WHEN o.md < 0 THEN 'fail' ELSE 'pass' END FROM o
UNION ALL SELECT 'orders', 'row_count_range', o.n, CASE WHEN o.n < 100 OR o.n > 10000 THEN 'warn' ELSE 'pass' END FROM o
UNION ALL SELECT 'inventory_snapshots', 'row_count_positive', i.n, CASE WHEN i.n = 0 THEN 'fail' ELSE 'pass' END FROM i
UNION ALL SELECT 'inventory_snapshots', 'missing_product_id', i.missing, CASE WHEN i.missing > 0 THEN 'fail' ELSE 'pass' END FROM i
UNION ALL SELECT 'inventory_snapshots', 'min_qty_on_hand', i.mq, CASE WHEN i.mq < 0 THEN 'fail' ELSE 'pass' END FROM i
