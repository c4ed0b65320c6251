-- Single paid payments above the order's net revenue by more than a cent.
SELECT p.payment_id, p.order_id, p.amount::DECIMAL(18,2) AS paid_amount, o.net_revenue::DECIMAL(18,2) AS order_net_revenue
FROM payments p JOIN shop_orders o ON p.order_id = o.order_id
WHERE p.status = 'paid' AND p.amount::DECIMAL(18,2) > o.net_revenue::DECIMAL(18,2) + 0.01
