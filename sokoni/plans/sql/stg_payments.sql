-- Typed staging of payments.
SELECT payment_id, order_id, method, amount::DECIMAL(18,2) AS amount, status, timezone('UTC', paid_at) AS paid_at FROM payments
