-- Share of each signup-month cohort with a delivered order in each later month.
WITH c AS (SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month
           FROM customers WHERE signup_date IS NOT NULL GROUP BY customer_id),
s AS (SELECT cohort_month, count(*)::BIGINT AS cohort_customers FROM c GROUP BY 1),
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month
      FROM shop_orders WHERE order_status = 'delivered' AND customer_id IS NOT NULL),
m AS (SELECT c.cohort_month, a.order_month, count(*)::BIGINT AS active_customers
      FROM a JOIN c ON a.customer_id = c.customer_id WHERE a.order_month >= c.cohort_month GROUP BY 1, 2)
SELECT m.cohort_month, m.order_month,
       ((year(m.order_month) - year(m.cohort_month)) * 12 + month(m.order_month) - month(m.cohort_month))::INT
         AS months_since_signup,
       s.cohort_customers, m.active_customers, m.active_customers::DOUBLE / s.cohort_customers::DOUBLE AS retention_rate
FROM m JOIN s ON m.cohort_month = s.cohort_month
