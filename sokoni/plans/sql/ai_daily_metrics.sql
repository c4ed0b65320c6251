-- The governed daily metrics view.
SELECT * FROM {{metrics_daily}}
