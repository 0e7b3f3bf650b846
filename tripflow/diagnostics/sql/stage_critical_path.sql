-- with: stage_chains
WITH RECURSIVE best AS (
    SELECT app_id, stage_id, wall_ms, path_ms, parent AS previous_stage_id FROM stage_chains WHERE from_source
    QUALIFY row_number() OVER (PARTITION BY app_id, stage_id ORDER BY path_ms DESC, parent) = 1
), critical AS (
    SELECT app_id, first(stage_id ORDER BY path_ms DESC, stage_id) AS stage_id FROM best GROUP BY ALL
    UNION ALL
    SELECT app_id, previous_stage_id FROM critical JOIN best USING (app_id, stage_id)
)
SELECT best.*, critical.stage_id IS NOT NULL AS is_critical
FROM best LEFT JOIN critical ON critical.app_id = best.app_id AND critical.stage_id = best.stage_id
