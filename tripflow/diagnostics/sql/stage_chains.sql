-- For each stage and each stage that it starts from, itself included: the steps and wall time of a chain.
WITH RECURSIVE nodes AS (
    SELECT app_id, stage_id, coalesce(sum(end_ms - start_ms), 0)::BIGINT AS wall_ms FROM stages GROUP BY ALL
), edges AS (
    SELECT DISTINCT e.*
    FROM (SELECT app_id, stage_id, unnest(parent_ids) AS parent FROM stages) e
    JOIN nodes p ON p.app_id = e.app_id AND p.stage_id = e.parent
    WHERE e.parent < e.stage_id
), chains AS (
    SELECT app_id, stage_id, wall_ms, stage_id AS origin, NULL::BIGINT AS parent, 0 AS steps, wall_ms AS path_ms,
        NOT EXISTS (SELECT 1 FROM edges e WHERE e.app_id = n.app_id AND e.stage_id = n.stage_id) AS from_source
    FROM nodes n
    UNION ALL
    SELECT n.app_id, n.stage_id, n.wall_ms, origin, e.parent, steps + 1, max(path_ms) + n.wall_ms, from_source
    FROM chains c
    JOIN edges e ON e.app_id = c.app_id AND e.parent = c.stage_id
    JOIN nodes n ON n.app_id = e.app_id AND n.stage_id = e.stage_id
    GROUP BY n.app_id, n.stage_id, n.wall_ms, origin, e.parent, steps, from_source
)
SELECT * FROM chains
