SELECT host, count(DISTINCT (app_id, executor_id)) AS executors, count(task_id) AS tasks,
    count(*) FILTER (failed) AS failed_tasks,
    CASE WHEN sum(duration_ms) > 0 THEN coalesce(sum(gc_ms), 0) / sum(duration_ms) END AS gc_share,
    median(duration_ms / median_ms) FILTER (NOT failed AND median_ms > 0) AS median_slowdown
FROM executors
LEFT JOIN (
    SELECT *, median(duration_ms) OVER (PARTITION BY app_id, stage_id, stage_attempt, failed) AS median_ms FROM tasks
) USING (app_id, executor_id)
GROUP BY ALL
