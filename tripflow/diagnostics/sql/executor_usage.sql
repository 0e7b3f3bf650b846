SELECT *, CASE WHEN cores > 0 AND alive_ms > 0 THEN busy_ms / (cores * alive_ms) END AS core_usage,
    busy_ms / nullif(greatest(sum(busy_ms) OVER (PARTITION BY app_id), 0), 0) AS load_share
FROM (
    SELECT app_id, executor_id, host, cores, count(task_id) AS tasks, count(*) FILTER (failed) AS failed_tasks,
        coalesce(sum(duration_ms), 0)::BIGINT AS busy_ms, coalesce(sum(gc_ms), 0)::BIGINT AS gc_ms,
        coalesce(sum(shuffle_read_bytes), 0)::BIGINT AS shuffle_read_bytes,
        coalesce(removed_ms, end_ms) - added_ms AS alive_ms
    FROM executors LEFT JOIN runs USING (app_id) LEFT JOIN tasks USING (app_id, executor_id)
    GROUP BY ALL
)
