-- with: logged_task_events
SELECT app_id, task_id, stage_id, stage_attempt, executor_id, launch_ms,
    max(greatest(launch_ms, finish_ms)) OVER (PARTITION BY app_id) - launch_ms AS age_ms
FROM logged_task_events
QUALIFY task_id IS NOT NULL
    AND bool_and(kind = 'TaskStart') OVER (PARTITION BY app_id, task_id)
    AND row_number() OVER (PARTITION BY app_id, task_id ORDER BY position) = 1
