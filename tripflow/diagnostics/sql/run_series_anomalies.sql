SELECT app_id, name, duration_ms, q[1] AS q1_ms, q[2] AS median_ms, q[3] AS q3_ms,
    CASE WHEN duration_ms > q[3] + 1.5 * (q[3] - q[1]) THEN 'slow'
        WHEN duration_ms < q[1] - 1.5 * (q[3] - q[1]) THEN 'fast' ELSE 'none' END AS anomaly
FROM (
    SELECT app_id, name, end_ms - start_ms AS duration_ms,
        quantile_cont(end_ms - start_ms, [0.25, 0.5, 0.75]) OVER (PARTITION BY name) AS q
    FROM runs WHERE end_ms IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY name) >= 4
)
