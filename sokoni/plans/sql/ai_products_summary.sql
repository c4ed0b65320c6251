-- Product averages per category.
SELECT category, count(*)::BIGINT AS product_count, avg(unit_price) AS avg_price, avg(unit_cost) AS avg_cost,
       avg(unit_price - unit_cost) AS avg_margin
FROM {{dim_products}} GROUP BY category
