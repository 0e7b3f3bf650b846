-- with: last_plan_tree
WITH RECURSIVE nodes AS (
    SELECT *, count(*) OVER family AS siblings, row_number() OVER (family ORDER BY n) AS side
    FROM last_plan_tree WINDOW family AS (PARTITION BY app_id, execution_id, parent)
), sized AS (
    SELECT app_id, execution_id, parent, siblings, side, size FROM nodes WHERE size IS NOT NULL
    UNION ALL
    SELECT p.app_id, p.execution_id, p.parent, p.siblings, p.side, c.size
    FROM sized c JOIN nodes p ON p.app_id = c.app_id AND p.execution_id = c.execution_id AND p.n = c.parent
    WHERE c.siblings = 1 AND p.size IS NULL
)
SELECT j.app_id, j.execution_id, j.node_id, max(c.size) FILTER (c.side = 1) AS left_bytes,
    max(c.size) FILTER (c.side = 2) AS right_bytes,
    CASE WHEN right_bytes <= 10485760 AND right_bytes <= coalesce(left_bytes, right_bytes) THEN 'right'
        WHEN left_bytes <= 10485760 THEN 'left' ELSE 'none' END AS small_side
FROM nodes j LEFT JOIN sized c ON c.app_id = j.app_id AND c.execution_id = j.execution_id AND c.parent = j.n
WHERE j.operator_name = 'SortMergeJoin'
GROUP BY 1, 2, 3
