-- Revenue of delivered orders against their payments, per order date.
WITH ranked AS (
  SELECT order_id, order_date, net_revenue,
         row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, net_revenue DESC) AS nth
  FROM {{stg_orders}} WHERE order_status = 'delivered' AND order_id IS NOT NULL
), judged AS (
  SELECT r.*,
         (SELECT sum(amount) FROM {{stg_payments}} p WHERE p.order_id = r.order_id AND status = 'paid') AS paid,
         (SELECT sum(amount) FROM {{stg_payments}} p WHERE p.order_id = r.order_id AND status = 'refunded') AS refunded,
         order_id IN (SELECT order_id FROM payments WHERE status = 'refunded') AS has_refund,
         order_id IN (SELECT order_id FROM payments WHERE status IN ('paid', 'refunded')) AS has_payment
  FROM ranked r WHERE nth = 1
)
SELECT order_date, count(*) AS delivered_orders, sum(net_revenue)::DECIMAL(38,2) AS net_revenue,
       coalesce(sum(paid), 0)::DECIMAL(38,2) AS paid_amount,
       (sum(net_revenue) - coalesce(sum(paid), 0))::DECIMAL(38,2) AS difference,
       count(*) FILTER (has_refund) AS refunded_orders, coalesce(sum(refunded), 0)::DECIMAL(38,2) AS refunded_amount,
       count(*) FILTER (NOT has_payment) AS unpaid_orders
FROM judged GROUP BY order_date
