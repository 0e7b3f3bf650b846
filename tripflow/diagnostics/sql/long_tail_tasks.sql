-- with: good_tasks
SELECT app_id, task_id, stage_id, stage_attempt, partition_id, host, duration_ms, read_bytes,
    duration_ms / median_ms AS slowdown,
    CASE WHEN read_bytes > 0 AND CASE WHEN median_bytes = 0 THEN read_bytes * n >= 10 * all_bytes
        ELSE read_bytes >= 10 * median_bytes END THEN 'data' ELSE 'other' END AS cause
FROM (
    SELECT *, median(duration_ms) OVER peers AS median_ms, median(read_bytes) OVER peers AS median_bytes,
        sum(read_bytes) OVER peers AS all_bytes, count(*) OVER peers AS n
    FROM good_tasks WINDOW peers AS (PARTITION BY app_id, stage_id, stage_attempt)
)
LEFT JOIN executors USING (app_id, executor_id)
WHERE median_ms > 0 AND duration_ms >= 10 * median_ms
