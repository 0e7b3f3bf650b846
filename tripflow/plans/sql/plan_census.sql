-- with: plan_nodes
SELECT app_id, execution_id, last_version AS plan_version,
    count(*) FILTER (is_last AND operator_name = 'Scan') AS scans,
    count(*) FILTER (is_last AND operator_name = 'Exchange') AS exchanges,
    count(*) FILTER (is_last AND operator_name = 'BroadcastExchange') AS broadcast_exchanges,
    count(*) FILTER (is_last AND operator_name = 'ReusedExchange') AS reused_exchanges,
    count(*) FILTER (is_last AND operator_name = 'SortMergeJoin') AS sort_merge_joins,
    count(*) FILTER (is_last AND operator_name = 'BroadcastHashJoin') AS broadcast_hash_joins,
    count(*) FILTER (is_last AND operator_name = 'ShuffledHashJoin') AS shuffled_hash_joins,
    count(*) FILTER (is_last AND operator_name IN ('BroadcastNestedLoopJoin', 'CartesianProduct')) AS nested_loop_joins,
    count(*) FILTER (plan_nodes.plan_version = first_version AND operator_name = 'SortMergeJoin')
        AS planned_sort_merge_joins
FROM (
    SELECT app_id, execution_id, min(plan_version) AS first_version, max(plan_version) AS last_version
    FROM sql_plans GROUP BY ALL
)
LEFT JOIN plan_nodes USING (app_id, execution_id)
GROUP BY ALL
