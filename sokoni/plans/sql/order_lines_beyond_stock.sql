-- Order lines above the last stock count before the order's date.
WITH o AS (SELECT order_id, order_timestamp, warehouse_id FROM shop_orders
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp, warehouse_id) = 1),
i AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items WHERE quantity > 0),
c AS (SELECT product_id, warehouse_id, snapshot_date, max(qty_available) AS qty_available FROM inventory_snapshots
      WHERE qty_available IS NOT NULL GROUP BY ALL)
SELECT i.order_item_id, i.order_id, i.product_id, o.warehouse_id, o.order_timestamp, i.quantity, c.snapshot_date, c.qty_available
FROM i JOIN o USING (order_id) JOIN c ON c.product_id = i.product_id AND c.warehouse_id = o.warehouse_id
WHERE i.quantity > c.qty_available AND c.snapshot_date = (
    SELECT max(snapshot_date) FROM c AS d WHERE d.product_id = i.product_id AND d.warehouse_id = o.warehouse_id
    AND d.snapshot_date < o.order_timestamp::DATE)
