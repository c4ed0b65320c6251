-- Jobs and bytes per team label.
WITH t AS (
  SELECT *, lower(trim(list_filter(labels, lambda l: l.key = 'team')[1].value)) AS v FROM warehouse_jobs)
SELECT CASE WHEN v IS NULL OR v = '' THEN 'untagged' ELSE v END AS team, count(*)::BIGINT AS jobs,
       count_if(job_type = 'QUERY')::BIGINT AS query_jobs,
       coalesce(sum(total_bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(total_bytes_processed), 0)::BIGINT AS bytes_processed
FROM t GROUP BY 1
