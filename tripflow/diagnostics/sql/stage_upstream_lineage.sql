-- with: stage_chains
SELECT app_id, stage_id, count(*) FILTER (steps > 0) AS upstream_stages,
    count(*) FILTER (steps > 0 AND from_source) AS source_stages, max(steps) AS depth,
    coalesce(sum(read) FILTER (steps > 0), 0)::BIGINT AS upstream_input_bytes,
    coalesce(sum(took) FILTER (steps > 0), 0)::BIGINT AS upstream_task_ms
FROM (SELECT app_id, stage_id, origin, from_source, max(steps) AS steps FROM stage_chains GROUP BY ALL)
LEFT JOIN (
    SELECT app_id, stage_id AS origin, sum(input_bytes) AS read, sum(duration_ms) AS took FROM tasks GROUP BY ALL
) USING (app_id, origin)
GROUP BY ALL
