WITH timed AS (
    SELECT * FROM runs WHERE end_ms > start_ms
), steps AS (
    SELECT app_id, unnest([start_ms, end_ms]) AS at_ms, 0 AS step FROM timed
    UNION ALL
    SELECT app_id, unnest([greatest(launch_ms, start_ms), least(launch_ms + duration_ms, end_ms)]), unnest([1, -1])
    FROM tasks JOIN timed USING (app_id)
    WHERE greatest(launch_ms, start_ms) < least(launch_ms + duration_ms, end_ms)
), stretches AS (
    SELECT app_id, sum(sum(step)) OVER timeline AS running, lead(at_ms) OVER timeline - at_ms AS length_ms
    FROM steps GROUP BY app_id, at_ms WINDOW timeline AS (PARTITION BY app_id ORDER BY at_ms)
)
SELECT app_id, sum(length_ms)::BIGINT AS duration_ms,
    coalesce(sum(length_ms) FILTER (running = 0), 0)::BIGINT AS idle_ms,
    coalesce(sum(length_ms) FILTER (running = 1), 0)::BIGINT AS serial_ms,
    coalesce(sum(length_ms) FILTER (running > 1), 0)::BIGINT AS parallel_ms,
    coalesce(max(length_ms) FILTER (running = 0), 0) AS longest_idle_ms
FROM stretches
GROUP BY ALL
