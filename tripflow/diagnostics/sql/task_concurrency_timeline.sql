WITH pieces AS (
    SELECT app_id, slice_start_ms, greatest(launch_ms, slice_start_ms) AS from_ms,
        least(launch_ms + duration_ms, slice_start_ms + 10000) AS to_ms
    FROM (
        SELECT *,
            unnest(range(floor(launch_ms / 10000)::BIGINT * 10000, launch_ms + duration_ms, 10000)) AS slice_start_ms
        FROM tasks WHERE duration_ms > 0
    )
)
SELECT app_id, slice_start_ms, count(*) FILTER (step = 1) AS tasks, sum(-step * at_ms)::BIGINT AS busy_ms,
    max(running)::BIGINT AS peak_tasks
FROM (
    SELECT *, sum(step) OVER (PARTITION BY app_id, slice_start_ms ORDER BY at_ms) AS running
    FROM (SELECT app_id, slice_start_ms, unnest([from_ms, to_ms]) AS at_ms, unnest([1, -1]) AS step FROM pieces)
)
GROUP BY ALL
