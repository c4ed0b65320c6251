-- Customers per segment from the customer summary.
SELECT segment, sum(customer_count)::BIGINT AS customers FROM {{ai_customers_summary}} GROUP BY segment
ORDER BY customers DESC, segment ASC
