-- with: logged_events
SELECT app_id, started ->> '/App Name' AS name,
    CASE WHEN ended IS NULL THEN 'running' WHEN (ended ->> '/ExitCode') <> '0' THEN 'failed'
        ELSE 'completed' END AS status,
    len(started_ids) AS started_jobs,
    len(list_filter(started_ids, lambda id: NOT list_contains(ended_ids, id))) AS active_jobs, failed_jobs
FROM (
    SELECT app_id, arg_min(e, position) FILTER (kind = 'ApplicationStart') AS started,
        arg_min(e, position) FILTER (kind = 'ApplicationEnd') AS ended,
        list_distinct(list(CASE WHEN kind = 'JobStart' THEN e ->> '/Job ID' END)) AS started_ids,
        list_distinct(list(CASE WHEN kind = 'JobEnd' THEN e ->> '/Job ID' END)) AS ended_ids,
        count(DISTINCT e ->> '/Job ID')
            FILTER (kind = 'JobEnd' AND (e ->> '/Job Result/Result') = 'JobFailed') AS failed_jobs
    FROM logged_events WHERE kind IS NOT NULL GROUP BY ALL
)
