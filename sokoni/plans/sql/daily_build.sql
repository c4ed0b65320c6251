-- The daily build returns the daily metrics as built.
SELECT * FROM {{metrics_daily}}
