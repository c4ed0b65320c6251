-- Finance KPIs over the 90-day window.
WITH t AS (
  SELECT coalesce(sum(net_revenue)::DOUBLE, 0.0) AS total_net_revenue,
         coalesce(sum(total_discount)::DOUBLE, 0.0) AS total_discount,
         coalesce(sum(total_delivery_fees)::DOUBLE, 0.0) AS total_delivery_fees,
         coalesce(sum(total_gross_margin)::DOUBLE, 0.0) AS total_gross_margin
  FROM {{daily_metrics_window}})
SELECT *, CASE WHEN total_net_revenue = 0 THEN 0.0 ELSE total_gross_margin / total_net_revenue END AS margin_pct FROM t
