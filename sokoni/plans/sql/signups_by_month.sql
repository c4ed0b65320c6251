-- Monthly signups over the 24 months up to the latest order date.
SELECT date_trunc('month', signup_date)::DATE AS month, count(*)::BIGINT AS signups
FROM customers
WHERE signup_date >= ((SELECT max(order_date) FROM shop_orders) - INTERVAL 24 MONTH)::DATE
GROUP BY 1 ORDER BY 1
