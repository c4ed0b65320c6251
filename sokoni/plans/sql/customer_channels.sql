-- Customers per acquisition channel.
SELECT acquisition_channel, count(*)::BIGINT AS customer_count FROM customers GROUP BY acquisition_channel
ORDER BY customer_count DESC, acquisition_channel ASC
