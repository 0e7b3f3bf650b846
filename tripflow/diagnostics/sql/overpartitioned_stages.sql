-- with: good_tasks
SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, count(*) FILTER (read_bytes = 0) AS empty_tasks,
    count(*) FILTER (output_bytes > 0) AS writing_tasks, median(duration_ms) AS median_task_ms,
    avg(output_bytes) FILTER (output_bytes > 0) AS mean_output_bytes,
    sum(greatest(duration_ms - run_ms, 0))::BIGINT AS overhead_ms
FROM good_tasks
GROUP BY ALL
HAVING count(*) >= 64 AND median_task_ms < 1000
