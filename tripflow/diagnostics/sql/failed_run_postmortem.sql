WITH fatal AS (
    SELECT app_id, stage_id, stage_attempt, split_part(failure_reason, chr(10), 1) AS reason
    FROM (SELECT * FROM stages QUALIFY stage_attempt = max(stage_attempt) OVER (PARTITION BY app_id, stage_id))
    WHERE failure_reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY end_ms, stage_id) = 1
), worst AS (
    SELECT app_id, stage_id, partition_id, count(*) AS failures, count(DISTINCT host) AS hosts
    FROM tasks LEFT JOIN executors USING (app_id, executor_id)
    WHERE failed
    GROUP BY app_id, stage_id, partition_id
    QUALIFY row_number() OVER (PARTITION BY app_id, stage_id ORDER BY count(*) DESC, partition_id) = 1
), recovery AS (
    SELECT r.app_id, first(n.app_id ORDER BY n.start_ms, n.app_id) AS recovered_app_id,
        first(n.end_ms - r.end_ms ORDER BY n.start_ms, n.app_id) AS recovery_ms
    FROM runs r JOIN runs n ON n.name = r.name AND (n.start_ms, n.app_id) > (r.start_ms, r.app_id)
    WHERE r.exit_code <> 0 AND n.exit_code = 0 AND n.end_ms IS NOT NULL
    GROUP BY r.app_id
)
SELECT app_id,
    (SELECT min(job_id) FROM jobs j
        WHERE j.app_id = runs.app_id AND outcome = 'JobFailed' AND list_contains(stage_ids, fatal.stage_id)) AS job_id,
    stage_id, stage_attempt, reason, partition_id, coalesce(failures, 0) AS failures, coalesce(hosts, 0) AS hosts,
    (SELECT coalesce(sum(duration_ms), 0)::BIGINT FROM tasks t WHERE t.app_id = runs.app_id) AS lost_task_ms,
    recovered_app_id, recovery_ms
FROM runs LEFT JOIN fatal USING (app_id) LEFT JOIN worst USING (app_id, stage_id) LEFT JOIN recovery USING (app_id)
WHERE end_ms IS NOT NULL AND exit_code <> 0
