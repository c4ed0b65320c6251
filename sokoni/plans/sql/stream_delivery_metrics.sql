-- The stream's result once every row has arrived equals the batch daily delivery metrics.
SELECT * FROM {{deliveries_by_day}}
