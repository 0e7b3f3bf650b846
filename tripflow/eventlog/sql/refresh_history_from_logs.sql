-- with: logged_events, upsert_runs_from_logs, log_jobs, log_stages, log_tasks, log_executors
WITH all_tasks AS (
    SELECT app_id, input_bytes FROM log_tasks
    UNION ALL SELECT app_id, input_bytes FROM tasks ANTI JOIN log_tasks USING (app_id, task_id)
), all_jobs AS (
    SELECT app_id, job_id FROM log_jobs UNION SELECT app_id, job_id FROM jobs
), all_stages AS (
    SELECT app_id, stage_id, stage_attempt FROM log_stages UNION SELECT app_id, stage_id, stage_attempt FROM stages
), all_executors AS (
    SELECT app_id, executor_id FROM log_executors UNION SELECT app_id, executor_id FROM executors
), logged_plans AS (
    SELECT app_id, (e ->> '/executionId')::BIGINT AS execution_id, position, e ->> '/physicalPlanDescription' AS plan
    FROM logged_events
    WHERE kind IN ('SQLExecutionStart', 'SQLAdaptiveExecutionUpdate') AND execution_id IS NOT NULL AND plan IS NOT NULL
), all_plans AS (
    SELECT * FROM logged_plans
    UNION ALL
    SELECT app_id, execution_id, [plan_version], plan_text
    FROM sql_plans ANTI JOIN logged_plans USING (app_id, execution_id)
), merge_joins AS (
    SELECT app_id, arg_min(found, position) AS planned, arg_max(found, position) AS run
    FROM (
        SELECT *, len(regexp_extract_all(
            split_part(split_part(plan, chr(10) || chr(10), 1), '== Initial Plan ==', 1),
            '(?m)^[ :+-]*(?:\* )?SortMergeJoin(?:[^A-Za-z\n].*?)? \(\d+\)(?:, Statistics\(.*\))?$'
        )) AS found
        FROM all_plans
    )
    GROUP BY app_id, execution_id
), regressions AS (
    SELECT app_id, lag(app_id) OVER series AS previous_app_id,
        duration_ms / nullif(greatest(lag(duration_ms) OVER series, 0), 0) >= 2 AS slower,
        input_bytes / nullif(greatest(lag(input_bytes) OVER series, 0), 0) >= 2 AS larger
    FROM (
        SELECT *, end_ms - start_ms AS duration_ms,
            (SELECT coalesce(sum(input_bytes), 0) FROM all_tasks t WHERE t.app_id = r.app_id) AS input_bytes
        FROM upsert_runs_from_logs r WHERE end_ms IS NOT NULL
    )
    WINDOW series AS (PARTITION BY name ORDER BY start_ms, app_id)
)
SELECT a.app_id, a.app_id IN (SELECT app_id FROM upsert_runs_from_logs) AS has_run,
    (SELECT count(*) FROM all_jobs x WHERE x.app_id = a.app_id) AS jobs,
    (SELECT count(*) FROM all_stages x WHERE x.app_id = a.app_id) AS stage_attempts,
    (SELECT count(*) FROM all_tasks x WHERE x.app_id = a.app_id) AS tasks,
    (SELECT count(*) FROM all_executors x WHERE x.app_id = a.app_id) AS executors,
    (SELECT coalesce(sum(planned), 0)::BIGINT FROM merge_joins x WHERE x.app_id = a.app_id) AS planned_sort_merge_joins,
    (SELECT coalesce(sum(run), 0)::BIGINT FROM merge_joins x WHERE x.app_id = a.app_id) AS sort_merge_joins,
    previous_app_id,
    CASE WHEN slower AND larger THEN 'slower_with_more_input' WHEN slower THEN 'slower'
        WHEN previous_app_id IS NOT NULL THEN 'steady' END AS verdict
FROM (SELECT app_id FROM logged_events UNION SELECT app_id FROM runs) a
LEFT JOIN regressions USING (app_id)
