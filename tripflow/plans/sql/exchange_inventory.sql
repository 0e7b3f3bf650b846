-- with: last_plan_tree, last_plan_blocks
SELECT app_id, execution_id, node_id,
    CASE WHEN arguments LIKE 'hashpartitioning(%' THEN 'hash' WHEN arguments LIKE 'rangepartitioning(%' THEN 'range'
        WHEN arguments LIKE 'RoundRobinPartitioning(%' THEN 'round_robin'
        WHEN arguments LIKE 'SinglePartition%' THEN 'single' END AS scheme,
    CASE WHEN scheme IN ('hash', 'range')
        THEN array_to_string(list_transform(items[:-2], lambda item: split_part(item, '#', 1)), ',')
        END AS shuffle_keys,
    CASE WHEN scheme = 'single' THEN 1 WHEN scheme IS NOT NULL THEN items[-1]::INTEGER END AS partition_count,
    size_bytes, size_bytes / nullif(partition_count, 0) AS bytes_per_partition
FROM (
    SELECT x.app_id, x.execution_id, x.node_id, p.size AS size_bytes,
        regexp_extract(block, '\nArguments: (.*)', 1) AS arguments,
        string_split(regexp_extract(arguments, '\((.*)\)', 1), ', ') AS items
    FROM last_plan_tree x
    LEFT JOIN last_plan_blocks b ON b.app_id = x.app_id AND b.execution_id = x.execution_id AND b.node_id = x.node_id
    LEFT JOIN last_plan_tree p ON p.app_id = x.app_id AND p.execution_id = x.execution_id AND p.n = x.parent
    WHERE x.operator_name = 'Exchange'
)
