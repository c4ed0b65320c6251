-- Release checks of the daily metrics candidate.
WITH m AS ({{metrics_daily}}),
c AS (
  SELECT 'unique_metric_date' AS check_name, (SELECT count(*) FROM (SELECT metric_date FROM m WHERE metric_date IS NOT NULL
                                                GROUP BY 1 HAVING count(*) > 1))::DOUBLE AS value
  UNION ALL SELECT 'not_null_metric_date', (SELECT count(*) FROM m WHERE metric_date IS NULL)::DOUBLE
  UNION ALL SELECT 'within_bounds', (SELECT count(*) FROM ({{check_metric_bounds}}))::DOUBLE)
SELECT 'metrics_daily' AS table_name, check_name, value, CASE WHEN value > 0 THEN 'fail' ELSE 'pass' END AS status FROM c
