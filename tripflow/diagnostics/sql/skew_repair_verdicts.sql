-- with: good_tasks, classify_stages, stage_skew
WITH measured AS (
    SELECT app_id, lag(app_id) OVER (PARTITION BY name ORDER BY start_ms, app_id) AS before_app_id,
        end_ms - start_ms AS took, count(*) FILTER (shape = 'data_skew') AS skewed, max(data_ratio) AS worst,
        (SELECT max(duration_ms) FROM good_tasks t WHERE t.app_id = runs.app_id) AS longest
    FROM runs JOIN classify_stages USING (app_id) JOIN stage_skew USING (app_id, stage_id, stage_attempt)
    WHERE exit_code = 0 AND end_ms IS NOT NULL
    GROUP BY runs.app_id, name, start_ms, end_ms
)
SELECT a.app_id, a.before_app_id, b.skewed AS before_skewed_stages, a.skewed AS after_skewed_stages,
    b.worst AS before_worst_data_ratio, a.worst AS after_worst_data_ratio,
    b.longest AS before_longest_task_ms, a.longest AS after_longest_task_ms,
    CASE WHEN a.took > 0 THEN b.took / a.took END AS speedup, a.skewed = 0 AS skew_removed
FROM measured a JOIN measured b ON b.app_id = a.before_app_id
WHERE b.skewed > 0
