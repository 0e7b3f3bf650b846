-- with: last_plan_tree, last_plan_blocks, stage_jobs
SELECT DISTINCT app_id, stage_id, execution_id, node_id, operator_name
FROM stages
JOIN stage_jobs USING (app_id, stage_id)
JOIN last_plan_tree USING (app_id, execution_id)
JOIN last_plan_blocks USING (app_id, execution_id, node_id)
WHERE list_contains(
    scopes, 'WholeStageCodegen (' || nullif(regexp_extract(block, '^.*\[codegen id : (\d+)\]', 1), '') || ')'
)
