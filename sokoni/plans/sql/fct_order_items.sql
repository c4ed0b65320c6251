-- Order line fact: lines with their order's attributes, cost and margin.
WITH i AS ({{stg_order_items}}), o AS (SELECT order_id, order_date, order_status, channel, customer_id FROM shop_orders)
SELECT i.order_item_id, i.order_id, i.product_id, o.order_date, o.order_status, o.channel, o.customer_id,
       i.quantity, i.unit_price, i.unit_cost, i.line_total,
       (i.quantity * i.unit_cost)::DECIMAL(38,2) AS line_cost,
       (i.line_total - i.quantity * i.unit_cost)::DECIMAL(38,2) AS line_margin
FROM i LEFT JOIN o ON i.order_id = o.order_id
