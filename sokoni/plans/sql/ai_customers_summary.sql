-- Customers per segment and acquisition channel.
SELECT segment, acquisition_channel, count(*)::BIGINT AS customer_count FROM customers GROUP BY ALL
