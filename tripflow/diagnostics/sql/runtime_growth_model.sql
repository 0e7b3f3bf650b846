-- with: good_tasks
SELECT name, count(*) AS run_count, regr_slope(y, x) AS seconds_per_gib, regr_intercept(y, x) AS base_seconds,
    base_seconds + seconds_per_gib * 2 * max(x) AS doubled_input_seconds
FROM (
    SELECT app_id, name, (end_ms - start_ms) / 1000 AS y, coalesce(sum(input_bytes), 0) / 1073741824 AS x
    FROM runs LEFT JOIN good_tasks USING (app_id)
    WHERE exit_code = 0 AND end_ms IS NOT NULL
    GROUP BY ALL
)
GROUP BY name
HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
