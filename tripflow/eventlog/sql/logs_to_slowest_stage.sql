-- with: log_stages, log_tasks
SELECT app_id, stage_id, stage_attempt, wall_ms, count(task_id) AS tasks, median(duration_ms) AS median_task_ms,
    max(duration_ms) AS max_task_ms, coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes
FROM (
    SELECT app_id, stage_id, stage_attempt, end_ms - start_ms AS wall_ms FROM log_stages WHERE wall_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY wall_ms DESC, stage_id, stage_attempt) = 1
)
LEFT JOIN (SELECT * FROM log_tasks WHERE NOT failed) USING (app_id, stage_id, stage_attempt)
GROUP BY ALL
