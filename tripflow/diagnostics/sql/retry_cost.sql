SELECT app_id, stage_id, count(DISTINCT stage_attempt) AS stage_attempts, count(*) FILTER (failed) AS failed_tasks,
    count(*) FILTER (redone) AS redone_tasks, (sum(duration_ms) FILTER (failed OR redone))::BIGINT AS wasted_ms,
    CASE WHEN sum(duration_ms) > 0 THEN wasted_ms / sum(duration_ms) END AS wasted_share,
    first(end_reason ORDER BY alike DESC, end_reason) FILTER (failed) AS top_reason
FROM (
    SELECT *, count(*) OVER (PARTITION BY app_id, stage_id, failed, end_reason) AS alike,
        NOT failed AND row_number() OVER (
            PARTITION BY app_id, stage_id, partition_id, failed ORDER BY launch_ms, task_id
        ) > 1 AS redone
    FROM tasks
)
GROUP BY 1, 2
HAVING bool_or(failed OR redone)
