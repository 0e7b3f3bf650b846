SELECT app_id, execution_id, regexp_extract(block, '^\((\d+)\) ', 1)::INTEGER AS node_id, block
FROM (
    SELECT app_id, execution_id, unnest(regexp_split_to_array(arg_max(plan_text, plan_version), '\n\n+')) AS block
    FROM sql_plans GROUP BY app_id, execution_id
)
WHERE regexp_matches(block, '^\(\d+\) ')
