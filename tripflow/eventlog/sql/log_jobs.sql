-- with: logged_events
SELECT app_id, job_id, started ->> '/Properties/spark.job.description' AS description,
    try_cast(started ->> '/Properties/spark.sql.execution.id' AS BIGINT) AS execution_id,
    json_extract(started, '/Stage IDs')::BIGINT[] AS stage_ids, (started ->> '/Submission Time')::BIGINT AS start_ms,
    (ended ->> '/Completion Time')::BIGINT AS end_ms, ended ->> '/Job Result/Result' AS outcome
FROM (
    SELECT app_id, (e ->> '/Job ID')::BIGINT AS job_id, arg_min(e, position) FILTER (kind = 'JobStart') AS started,
        arg_min(e, position) FILTER (kind = 'JobEnd') AS ended
    FROM logged_events GROUP BY ALL
)
WHERE job_id IS NOT NULL AND started IS NOT NULL
