-- Customers per segment.
SELECT segment, count(*)::BIGINT AS customer_count FROM customers GROUP BY segment
ORDER BY customer_count DESC, segment ASC
