-- Pairs of products in the baskets of delivered orders.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE quantity > 0
           AND order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, t.n AS orders_together, sa.n AS orders_a, sb.n AS orders_b,
       t.n * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (sa.n * sb.n) AS lift
FROM t JOIN s sa ON sa.product_id = t.a JOIN s sb ON sb.product_id = t.b
