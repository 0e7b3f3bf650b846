SELECT name, end_reason, count(DISTINCT app_id) AS runs, count(*) AS failed_tasks, sum(duration_ms)::BIGINT AS lost_ms,
    count(DISTINCT host) AS hosts, first(host ORDER BY on_host DESC, host) AS worst_host,
    nullif(max(on_host), 0) / count(*) AS worst_host_share
FROM (
    SELECT *, count(host) OVER (PARTITION BY name, end_reason, host) AS on_host
    FROM tasks JOIN runs USING (app_id) LEFT JOIN executors USING (app_id, executor_id)
    WHERE failed
)
GROUP BY ALL
