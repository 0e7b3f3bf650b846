-- with: logged_events, log_tasks
SELECT app_id, stage_id, stage_attempt, max(num_tasks) AS planned_tasks,
    count(*) FILTER (NOT failed) AS succeeded_tasks,
    count(*) FILTER (failed) AS failed_tasks, max(duration_ms) AS max_task_ms,
    CASE WHEN count(*) FILTER (kind = 'StageCompleted') = 0 THEN 'active'
        WHEN count(reason) FILTER (kind = 'StageCompleted') > 0 THEN 'failed' ELSE 'complete' END AS status
FROM (
    SELECT app_id, kind, (e ->> '/Stage Info/Stage ID')::BIGINT AS stage_id,
        (e ->> '/Stage Info/Stage Attempt ID')::INTEGER AS stage_attempt,
        (e ->> '/Stage Info/Number of Tasks')::INTEGER AS num_tasks, e ->> '/Stage Info/Failure Reason' AS reason
    FROM logged_events WHERE kind IN ('StageSubmitted', 'StageCompleted')
    UNION ALL BY NAME
    SELECT * FROM log_tasks
)
WHERE stage_id IS NOT NULL AND stage_attempt IS NOT NULL
GROUP BY ALL
