-- Purchase-order performance per supplier and month of ordering.
WITH f AS ({{fct_supplier_orders}}),
s AS (SELECT supplier_id, min(supplier_name) AS supplier_name, min(lead_time_days) AS lead_time_days
      FROM suppliers GROUP BY supplier_id)
SELECT f.supplier_id, min(s.supplier_name) AS supplier_name, date_trunc('month', CAST(f.ordered_at AS DATE))::DATE AS month,
       count(*)::BIGINT AS purchase_orders, count_if(f.received_qty IS NULL)::BIGINT AS open_orders,
       avg(f.actual_lead_days::DOUBLE) AS avg_lead_days, min(s.lead_time_days) AS lead_time_days,
       avg((f.actual_lead_days - s.lead_time_days)::DOUBLE) AS avg_days_beyond_promise,
       count_if(f.actual_lead_days > s.lead_time_days)::BIGINT AS late_receipts,
       sum(f.received_qty)::DOUBLE / nullif(sum(CASE WHEN f.received_qty IS NOT NULL THEN f.ordered_qty END), 0)::DOUBLE
         AS fill_rate
FROM f LEFT JOIN s ON f.supplier_id = s.supplier_id
GROUP BY f.supplier_id, 3
