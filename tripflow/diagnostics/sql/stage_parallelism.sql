SELECT app_id, stage_id, stage_attempt, num_tasks, wall_ms, cores,
    CASE WHEN cores > 0 THEN ceil(num_tasks / cores)::BIGINT END AS waves,
    count(DISTINCT executor_id) AS executors_used, coalesce(sum(duration_ms), 0)::BIGINT AS busy_ms,
    CASE WHEN cores > 0 AND wall_ms > 0 THEN busy_ms / (cores * wall_ms) END AS core_usage
FROM (
    SELECT *, end_ms - start_ms AS wall_ms, (
        SELECT coalesce(sum(cores), 0)::BIGINT FROM executors e
        WHERE e.app_id = s.app_id AND added_ms <= start_ms AND coalesce(removed_ms > start_ms, true)
    ) AS cores
    FROM stages s WHERE start_ms IS NOT NULL
)
LEFT JOIN tasks USING (app_id, stage_id, stage_attempt)
GROUP BY 1, 2, 3, 4, 5, 6
