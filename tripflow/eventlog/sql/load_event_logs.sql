-- with: logged_events
SELECT app_id, count(*) AS line_count, count(*) - count(kind) AS bad_lines,
    count(DISTINCT e ->> '/Job ID') FILTER (kind = 'JobStart') AS jobs,
    count(DISTINCT (e ->> '/Stage Info/Stage ID') || '.' || (e ->> '/Stage Info/Stage Attempt ID'))
        FILTER (kind = 'StageCompleted') AS stage_attempts,
    count(DISTINCT e ->> '/Task Info/Task ID') FILTER (kind = 'TaskEnd') AS tasks,
    count(DISTINCT e ->> '/Executor ID') FILTER (kind = 'ExecutorAdded') AS executors,
    count(DISTINCT e ->> '/executionId')
        FILTER (kind IN ('SQLExecutionStart', 'SQLAdaptiveExecutionUpdate')) AS sql_plans
FROM logged_events
GROUP BY ALL
