-- with: logged_events
SELECT app_id, started ->> '/App Name' AS name, (started ->> '/Timestamp')::BIGINT AS start_ms,
    (ended ->> '/Timestamp')::BIGINT AS end_ms, (ended ->> '/ExitCode')::INTEGER AS exit_code,
    try_cast(environment ->> '/Spark Properties/spark.sql.shuffle.partitions' AS INTEGER) AS shuffle_partitions
FROM (
    SELECT app_id, arg_min(e, position) FILTER (kind = 'ApplicationStart') AS started,
        arg_min(e, position) FILTER (kind = 'ApplicationEnd') AS ended,
        arg_min(e, position) FILTER (kind = 'EnvironmentUpdate') AS environment
    FROM logged_events GROUP BY ALL
)
