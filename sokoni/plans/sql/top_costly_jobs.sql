-- The 20 costliest query jobs of the 7 days up to the latest job.
SELECT job_id, query, total_bytes_billed, total_bytes_processed FROM warehouse_jobs
WHERE job_type = 'QUERY' AND creation_time >= (SELECT max(creation_time) FROM warehouse_jobs) - INTERVAL 7 DAY
ORDER BY total_bytes_billed DESC NULLS LAST, job_id ASC LIMIT 20
