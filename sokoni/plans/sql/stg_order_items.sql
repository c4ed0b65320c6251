-- Typed staging of order lines.
SELECT order_item_id, order_id, product_id, quantity::BIGINT AS quantity,
       unit_price::DECIMAL(18,2) AS unit_price, unit_cost::DECIMAL(18,2) AS unit_cost,
       line_total::DECIMAL(18,2) AS line_total
FROM order_items
