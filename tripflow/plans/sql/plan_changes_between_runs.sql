-- with: plan_nodes
WITH pairs AS (
    SELECT app_id, lag(app_id) OVER (PARTITION BY name ORDER BY start_ms, app_id) AS previous_app_id
    FROM runs SEMI JOIN sql_plans USING (app_id) WHERE exit_code = 0
)
SELECT p.app_id, previous_app_id, operator_name, count(*) FILTER (n.app_id = previous_app_id) AS previous_count,
    count(*) FILTER (n.app_id = p.app_id) AS new_count
FROM pairs p JOIN plan_nodes n ON n.app_id IN (p.app_id, previous_app_id)
WHERE is_last AND previous_app_id IS NOT NULL
GROUP BY ALL
HAVING previous_count <> new_count
