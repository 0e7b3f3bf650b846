-- with: plan_nodes
SELECT node.*, (
    SELECT max(above.n) FROM plan_nodes above
    WHERE above.is_last AND above.app_id = node.app_id AND above.execution_id = node.execution_id
        AND above.n < node.n AND above.indent < node.indent
) AS parent
FROM plan_nodes node
WHERE is_last
