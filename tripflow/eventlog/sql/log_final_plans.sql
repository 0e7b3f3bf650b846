-- with: logged_events
SELECT app_id, execution_id, count(*) AS versions, arg_max(plan, position) AS plan_text
FROM (
    SELECT *, (e ->> '/executionId')::BIGINT AS execution_id, e ->> '/physicalPlanDescription' AS plan
    FROM logged_events WHERE kind IN ('SQLExecutionStart', 'SQLAdaptiveExecutionUpdate')
)
WHERE execution_id IS NOT NULL AND plan IS NOT NULL
GROUP BY ALL
