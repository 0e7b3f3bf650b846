SELECT *, CASE WHEN duration_ratio >= 2 AND input_ratio >= 2 THEN 'slower_with_more_input'
    WHEN duration_ratio >= 2 THEN 'slower' ELSE 'steady' END AS verdict
FROM (
    SELECT app_id, name, lag(app_id) OVER series AS previous_app_id, duration_ms, input_bytes,
        duration_ms / nullif(greatest(lag(duration_ms) OVER series, 0), 0) AS duration_ratio,
        input_bytes / nullif(greatest(lag(input_bytes) OVER series, 0), 0) AS input_ratio
    FROM (
        SELECT app_id, name, start_ms, end_ms - start_ms AS duration_ms,
            (SELECT coalesce(sum(input_bytes), 0)::BIGINT FROM tasks t WHERE t.app_id = r.app_id) AS input_bytes
        FROM runs r WHERE end_ms IS NOT NULL
    )
    WINDOW series AS (PARTITION BY name ORDER BY start_ms, app_id)
)
WHERE previous_app_id IS NOT NULL
