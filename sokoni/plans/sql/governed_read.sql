-- The 100 latest days of the governed daily metrics.
SELECT * FROM {{metrics_daily}} ORDER BY metric_date DESC NULLS LAST LIMIT 100
