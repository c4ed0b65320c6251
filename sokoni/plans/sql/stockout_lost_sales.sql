-- Sales lost on stockout days, judged by sales on the other days.
WITH o AS (SELECT order_id, order_date, warehouse_id FROM shop_orders WHERE order_status = 'delivered'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, warehouse_id) = 1),
i AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items),
u AS (SELECT product_id, warehouse_id, order_date, sum(quantity) AS units FROM i JOIN o USING (order_id) GROUP BY ALL),
d AS (SELECT product_id, warehouse_id, snapshot_date, coalesce(bool_or(qty_available <= 0), false) AS out FROM inventory_snapshots GROUP BY ALL),
t AS (SELECT d.product_id, d.warehouse_id, count_if(out) AS outs, count_if(NOT out) AS ins,
             coalesce(sum(units) FILTER (out), 0) AS sold_out, coalesce(sum(units) FILTER (NOT out), 0) AS sold_in
      FROM d LEFT JOIN u ON u.product_id = d.product_id AND u.warehouse_id = d.warehouse_id AND u.order_date = d.snapshot_date GROUP BY ALL),
l AS (SELECT *, CASE WHEN ins > 0 THEN greatest(sold_in::DOUBLE * outs / ins - sold_out, 0) END AS lost FROM t WHERE outs > 0)
SELECT l.product_id, l.warehouse_id, outs::BIGINT AS stockout_days, ins::BIGINT AS in_stock_days, lost AS lost_units, lost * p.unit_price AS lost_revenue
FROM l LEFT JOIN products p ON p.product_id = l.product_id
