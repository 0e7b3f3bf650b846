WITH active AS (SELECT * FROM runs WHERE end_ms > start_ms),
holds AS (
    SELECT app_id, cores, greatest(added_ms, start_ms) AS since, least(coalesce(removed_ms, end_ms), end_ms) AS until
    FROM executors JOIN active USING (app_id)
    WHERE cores > 0 AND since < until
), levels AS (
    SELECT instant, sum(cores) AS cores
    FROM (SELECT since AS instant FROM holds UNION SELECT start_ms FROM active)
    JOIN holds ON since <= instant AND instant < until
    GROUP BY instant
), beside AS (
    SELECT r.app_id, count(*) - 1 AS overlapping_runs, count(*) FILTER (o.name = r.name) - 1 AS same_name_runs
    FROM active r JOIN active o ON o.start_ms < r.end_ms AND r.start_ms < o.end_ms
    GROUP BY r.app_id
), held AS (
    SELECT app_id, sum(core_ms) FILTER (is_own) AS own_ms, sum(core_ms) FILTER (NOT is_own) AS other_ms
    FROM (
        SELECT r.app_id, h.app_id = r.app_id AS is_own,
            cores * (least(until, end_ms) - greatest(since, start_ms)) AS core_ms
        FROM active r JOIN holds h ON since < end_ms AND start_ms < until
    )
    GROUP BY app_id
)
SELECT app_id, overlapping_runs, same_name_runs, coalesce(own_ms, 0) / (end_ms - start_ms) AS own_cores,
    coalesce(other_ms, 0) / (end_ms - start_ms) AS other_cores,
    (SELECT coalesce(max(cores), 0)::BIGINT FROM levels WHERE start_ms <= instant AND instant < end_ms) AS peak_cores
FROM active JOIN beside USING (app_id) LEFT JOIN held USING (app_id)
