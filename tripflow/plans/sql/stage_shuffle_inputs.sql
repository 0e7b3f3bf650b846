-- with: last_plan_tree, last_plan_blocks, exchange_inventory, stage_plan_operators, classify_stages
WITH RECURSIVE nodes AS (
    SELECT *, count(*) OVER (PARTITION BY app_id, execution_id, parent) AS siblings,
        coalesce(regexp_matches(block, '^.*\[codegen id : \d+\]'), false) OR operator_name LIKE '%Exchange' AS ends_walk
    FROM last_plan_tree LEFT JOIN last_plan_blocks USING (app_id, execution_id, node_id)
), steps AS (
    SELECT app_id, execution_id, 'down' AS direction, parent AS from_n, n AS to_n, false AS to_fork
    FROM nodes WHERE siblings = 1
    UNION ALL
    SELECT app_id, execution_id, 'up', n, parent, siblings > 1 FROM nodes
), walks AS (
    SELECT app_id, execution_id, node_id AS exchange_id, unnest(['down', 'up']) AS direction, n, node_id, false AS ended
    FROM nodes WHERE operator_name = 'Exchange'
    UNION ALL
    SELECT app_id, execution_id, exchange_id, direction, nodes.n, nodes.node_id, ends_walk OR to_fork
    FROM walks JOIN steps USING (app_id, execution_id, direction) JOIN nodes USING (app_id, execution_id)
    WHERE NOT ended AND from_n = walks.n AND to_n = nodes.n
), sides AS (
    SELECT app_id, execution_id, exchange_id AS node_id,
        unnest(list(stage_id) FILTER (direction = 'down')) AS writer_stage_id,
        list(stage_id) FILTER (direction = 'up') AS readers
    FROM walks JOIN stage_plan_operators USING (app_id, execution_id, node_id) WHERE ended
    GROUP BY app_id, execution_id, exchange_id
)
SELECT app_id, stage_id, stage_attempt, writer_stage_id, execution_id, node_id,
    scheme, shuffle_keys, partition_count, shape
FROM (SELECT *, flatten(list(parent_ids) OVER (PARTITION BY app_id, stage_id)) AS parents FROM stages)
JOIN sides USING (app_id)
JOIN exchange_inventory USING (app_id, execution_id, node_id)
LEFT JOIN classify_stages USING (app_id, stage_id, stage_attempt)
WHERE writer_stage_id < stage_id AND (list_contains(readers, stage_id) OR list_contains(parents, writer_stage_id))
