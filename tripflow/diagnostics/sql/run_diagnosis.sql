-- with: run_regressions, classify_stages
SELECT app_id, name, duration_ratio AS slowdown, stage_id, stage_attempt, wall_ms, shape
FROM run_regressions
LEFT JOIN (
    SELECT app_id, stage_id, stage_attempt, end_ms - start_ms AS wall_ms FROM stages WHERE start_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY wall_ms DESC, stage_id, stage_attempt) = 1
) USING (app_id)
LEFT JOIN classify_stages USING (app_id, stage_id, stage_attempt)
WHERE duration_ratio >= 2
