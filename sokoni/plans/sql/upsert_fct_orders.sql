-- Merging every order row into an empty table: one row per order id (the
-- greatest of its rows, column by column) with the totals of its lines.
WITH s AS ({{stg_orders}}),
o AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
          customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_timestamp DESC NULLS LAST,
          order_status DESC NULLS LAST, channel DESC NULLS LAST, delivery_zone_id DESC NULLS LAST,
          warehouse_id DESC NULLS LAST, gross_amount DESC NULLS LAST, discount_amount DESC NULLS LAST,
          delivery_fee DESC NULLS LAST, net_revenue DESC NULLS LAST) AS rn
        FROM s) WHERE rn = 1),
i AS (
  SELECT order_id, count(*)::BIGINT AS item_count, sum(quantity)::BIGINT AS total_quantity,
         sum(line_total::DECIMAL(18,2))::DECIMAL(38,2) AS items_subtotal,
         coalesce(sum(quantity * unit_cost::DECIMAL(18,2)), 0)::DECIMAL(38,2) AS items_cost
  FROM order_items GROUP BY order_id)
SELECT o.*, coalesce(i.item_count, 0)::BIGINT AS item_count, coalesce(i.total_quantity, 0)::BIGINT AS total_quantity,
       coalesce(i.items_subtotal, 0)::DECIMAL(38,2) AS items_subtotal, coalesce(i.items_cost, 0)::DECIMAL(38,2) AS items_cost,
       (coalesce(i.items_subtotal, 0) - coalesce(i.items_cost, 0))::DECIMAL(38,2) AS gross_margin
FROM o LEFT JOIN i USING (order_id)
