-- Daily metrics far from the median of their weekday in the 56 days before.
WITH m AS ({{metrics_daily}}),
v AS (UNPIVOT (SELECT metric_date, COLUMNS(* EXCLUDE metric_date)::DOUBLE FROM m WHERE metric_date IS NOT NULL)
      ON COLUMNS(* EXCLUDE metric_date) INTO NAME metric_name VALUE value),
b AS (SELECT v.metric_name, v.metric_date, s.value AS seen, dayofweek(s.metric_date) AS wd FROM v JOIN v s ON s.metric_name = v.metric_name
      AND s.metric_date BETWEEN v.metric_date - 56 AND v.metric_date - 1),
w AS (SELECT metric_name, metric_date, wd, median(seen) AS usual, count(*) AS n FROM b GROUP BY ALL),
s AS (SELECT metric_name, metric_date, median(abs(seen - usual)) AS spread FROM b JOIN w USING (metric_name, metric_date, wd) GROUP BY ALL),
j AS (SELECT v.*, CASE WHEN w.n >= 4 THEN w.usual END AS expected, s.spread,
             v.metric_name = 'on_time_delivery_rate' AND 7 = (SELECT count(*) FROM v x WHERE x.metric_name = v.metric_name AND x.value = 1.0
               AND x.metric_date BETWEEN v.metric_date - 6 AND v.metric_date) AS stuck
      FROM v LEFT JOIN w ON w.metric_name = v.metric_name AND w.metric_date = v.metric_date AND w.wd = dayofweek(v.metric_date)
      LEFT JOIN s ON s.metric_name = v.metric_name AND s.metric_date = v.metric_date)
SELECT metric_date, metric_name, value, expected, CASE WHEN stuck THEN 'stuck' ELSE 'unusual' END AS finding
FROM j WHERE stuck OR abs(value - expected) > 6 * spread
