-- with: good_tasks
SELECT app_id, stage_id, stage_attempt, count(*) AS executors, count(*) FILTER (pressured) AS pressured_executors,
    CASE pressured_executors WHEN count(*) THEN 'all' WHEN 1 THEN 'one' ELSE 'some' END AS extent,
    CASE WHEN extent = 'one' THEN min(executor_id) FILTER (pressured) END AS suspect_executor_id
FROM (
    SELECT app_id, stage_id, stage_attempt, executor_id,
        2 * count(*) FILTER (disk_spill_bytes > 0) >= count(*)
            OR (sum(gc_ms + fetch_wait_ms) > 0 AND 5 * sum(gc_ms + fetch_wait_ms) >= sum(duration_ms)) AS pressured
    FROM good_tasks GROUP BY ALL
)
GROUP BY 1, 2, 3
HAVING count(*) > 1 AND bool_or(pressured)
