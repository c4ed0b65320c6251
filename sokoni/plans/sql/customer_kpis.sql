-- Customer dashboard headline figures.
WITH seg AS ({{customer_segments}}), ch AS ({{customer_channels}}), su AS ({{signups_by_month}}),
ts AS (SELECT segment, customer_count FROM seg ORDER BY customer_count DESC, segment ASC LIMIT 1),
tc AS (SELECT acquisition_channel, customer_count FROM ch ORDER BY customer_count DESC, acquisition_channel ASC LIMIT 1),
lm AS (SELECT signups FROM su ORDER BY month DESC LIMIT 1)
SELECT coalesce((SELECT sum(customer_count) FROM seg), 0)::BIGINT AS total_customers,
       (SELECT count(*) FROM seg)::BIGINT AS segment_count,
       (SELECT segment FROM ts) AS top_segment,
       coalesce((SELECT customer_count FROM ts), 0)::BIGINT AS top_segment_count,
       (SELECT acquisition_channel FROM tc) AS top_channel,
       coalesce((SELECT customer_count FROM tc), 0)::BIGINT AS top_channel_count,
       coalesce((SELECT signups FROM lm), 0)::BIGINT AS latest_month_signups
