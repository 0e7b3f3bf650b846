-- with: good_tasks
SELECT app_id, stage_id, stage_attempt, metric, count(*) AS tasks, count(*) FILTER (v > 0) AS positive_tasks,
    min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    max(v) AS max_value, avg(v) AS mean_value
FROM (UNPIVOT good_tasks ON duration_ms, gc_ms, fetch_wait_ms, disk_spill_bytes, read_bytes INTO NAME metric VALUE v)
GROUP BY ALL
