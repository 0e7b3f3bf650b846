-- with: good_tasks, stage_skew
SELECT app_id, stage_id, stage_attempt, tasks,
    CASE WHEN tasks = 1 THEN 'serial' WHEN time_skew AND data_skew THEN 'data_skew' WHEN time_skew THEN 'straggler'
        WHEN 2 * spilling >= tasks OR (waited > 0 AND 5 * waited >= took) THEN 'pressure' ELSE 'balanced' END AS shape
FROM stage_skew
JOIN (
    SELECT app_id, stage_id, stage_attempt, count(*) FILTER (disk_spill_bytes > 0) AS spilling,
        sum(gc_ms + fetch_wait_ms) AS waited, sum(duration_ms) AS took
    FROM good_tasks GROUP BY ALL
) USING (app_id, stage_id, stage_attempt)
