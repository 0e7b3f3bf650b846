-- with: stage_jobs
WITH pairs AS (
    SELECT app_id, lag(app_id) OVER (PARTITION BY name ORDER BY start_ms, app_id) AS before_app_id
    FROM runs WHERE exit_code = 0 QUALIFY before_app_id IS NOT NULL
), measured AS (
    SELECT app_id AS run, description,
        (row_number() OVER (PARTITION BY app_id, description ORDER BY stage_id))::INTEGER AS stage_position,
        count(*) AS n, max(launch_ms + duration_ms) - min(launch_ms) AS span, max(duration_ms) AS longest,
        coalesce(sum(shuffle_read_bytes), 0)::BIGINT AS shuffled, coalesce(sum(disk_spill_bytes), 0)::BIGINT AS spilled
    FROM tasks LEFT JOIN stage_jobs USING (app_id, stage_id) GROUP BY app_id, description, stage_id
)
SELECT coalesce(a.app_id, b.app_id) AS app_id, coalesce(a.before_app_id, b.before_app_id) AS before_app_id,
    coalesce(a.description, b.description) AS description,
    coalesce(a.stage_position, b.stage_position) AS stage_position,
    b.n AS before_tasks, a.n AS after_tasks, b.span AS before_span_ms, a.span AS after_span_ms,
    b.longest AS before_max_task_ms, a.longest AS after_max_task_ms,
    b.shuffled AS before_shuffle_bytes, a.shuffled AS after_shuffle_bytes,
    b.spilled AS before_spill_bytes, a.spilled AS after_spill_bytes
FROM (SELECT * FROM pairs JOIN measured ON run = before_app_id) b
FULL JOIN (SELECT * FROM pairs JOIN measured ON run = app_id) a
    ON a.app_id = b.app_id AND a.description IS NOT DISTINCT FROM b.description AND a.stage_position = b.stage_position
