-- Units, revenue, cost and margin per category and month over delivered lines.
WITH f AS (SELECT order_item_id, min(product_id) AS product_id, min(order_date) AS order_date, min(quantity) AS quantity,
                  min(line_total) AS line_total, min(line_cost) AS line_cost, min(line_margin) AS line_margin
           FROM {{fct_order_items}} WHERE order_status = 'delivered' GROUP BY 1),
p AS (SELECT product_id, min(category) AS category FROM products GROUP BY product_id),
a AS (SELECT p.category, date_trunc('month', f.order_date)::DATE AS month, sum(f.quantity)::BIGINT AS units,
             sum(f.line_total)::DECIMAL(38,2) AS revenue, sum(f.line_cost)::DECIMAL(38,2) AS cost,
             sum(f.line_margin)::DECIMAL(38,2) AS margin
      FROM f LEFT JOIN p ON f.product_id = p.product_id GROUP BY 1, 2)
SELECT *, margin::DOUBLE / nullif(revenue::DOUBLE, 0) AS margin_pct FROM a
