SELECT app_id, stage_id, stage_attempt, task_id, partition_id, executor_id, launch_ms, duration_ms,
    coalesce(COLUMNS('^(run_ms|gc_ms|fetch_wait_ms|.*_bytes|.*_rows)$'), 0),
    coalesce(input_bytes, 0) + coalesce(shuffle_read_bytes, 0) AS read_bytes
FROM tasks
WHERE NOT failed
