-- Days of inventory cover per product and warehouse at its latest snapshot.
WITH inv AS (SELECT * FROM inventory_snapshots),
latest AS (
  SELECT product_id, warehouse_id, snapshot_date, qty_available FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                 ORDER BY snapshot_date DESC, qty_available DESC NULLS LAST, qty_on_hand DESC NULLS LAST) AS rn
    FROM inv) WHERE rn = 1),
daily AS (
  SELECT product_id, warehouse_id, order_date, sum(quantity) AS units FROM (
    SELECT i.order_item_id, min(i.product_id) AS product_id, min(o.warehouse_id) AS warehouse_id,
           min(o.order_date) AS order_date, min(i.quantity) AS quantity
    FROM order_items i JOIN (SELECT order_id, min(warehouse_id) AS warehouse_id, min(order_date) AS order_date
                             FROM shop_orders WHERE order_status = 'delivered'
                               AND order_date <= (SELECT max(snapshot_date) FROM latest)
                               AND order_date > (SELECT min(snapshot_date) - 28 FROM latest) GROUP BY 1) o ON i.order_id = o.order_id
    GROUP BY i.order_item_id, i.order_id) GROUP BY ALL),
sold AS (
  SELECT l.product_id, l.warehouse_id, l.snapshot_date, l.qty_available,
         coalesce(sum(d.units) FILTER (WHERE d.order_date <= l.snapshot_date AND d.order_date > l.snapshot_date - 28), 0)::BIGINT AS units_sold
  FROM latest l LEFT JOIN daily d ON l.product_id = d.product_id AND l.warehouse_id = d.warehouse_id
  GROUP BY ALL),
lead AS (
  SELECT p.product_id, s.lead_time_days FROM products p
  LEFT JOIN (SELECT supplier_id, min(lead_time_days) AS lead_time_days FROM suppliers GROUP BY 1) s ON p.supplier_id = s.supplier_id)
SELECT s.product_id, s.warehouse_id, s.snapshot_date, s.qty_available, s.units_sold,
       s.units_sold::DOUBLE / 28.0 AS avg_daily_units,
       CASE WHEN s.units_sold > 0 THEN s.qty_available::DOUBLE / (s.units_sold::DOUBLE / 28.0) END AS days_of_cover,
       l.lead_time_days,
       coalesce(s.qty_available <= 0, false)
         OR coalesce(CASE WHEN s.units_sold > 0 THEN s.qty_available::DOUBLE / (s.units_sold::DOUBLE / 28.0) END
                     < l.lead_time_days, false) AS reorder_now
FROM sold s LEFT JOIN lead l ON s.product_id = l.product_id
