-- with: logged_task_events
SELECT * EXCLUDE (kind, position, finish_ms)
FROM logged_task_events
WHERE kind = 'TaskEnd' AND task_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id, task_id ORDER BY position) = 1
