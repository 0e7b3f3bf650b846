-- with: logged_events
SELECT app_id, executor_id, added ->> '/Executor Info/Host' AS host,
    (added ->> '/Executor Info/Total Cores')::INTEGER AS cores,
    (added ->> '/Timestamp')::BIGINT AS added_ms, (removed ->> '/Timestamp')::BIGINT AS removed_ms
FROM (
    SELECT app_id, e ->> '/Executor ID' AS executor_id, arg_min(e, position) FILTER (kind = 'ExecutorAdded') AS added,
        arg_min(e, position) FILTER (kind = 'ExecutorRemoved') AS removed
    FROM logged_events GROUP BY ALL
)
WHERE executor_id IS NOT NULL AND added IS NOT NULL
