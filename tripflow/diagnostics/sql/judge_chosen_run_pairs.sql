-- with: good_tasks, stage_skew
WITH measured AS (
    SELECT app_id, first(app_id) OVER (PARTITION BY name ORDER BY end_ms - start_ms DESC, app_id) AS before_app_id,
        coalesce(sum(output_rows), 0) AS written,
        [coalesce(sum(disk_spill_bytes), 0),
            (SELECT coalesce(max(greatest(time_ratio, data_ratio)), 0) FROM stage_skew s WHERE s.app_id = runs.app_id),
            coalesce(sum(shuffle_write_bytes), 0), count(*) FILTER (output_rows > 0)]::DOUBLE[] AS amounts,
        [end_ms - start_ms, max(duration_ms), sum(duration_ms) FILTER (shuffle_read_bytes > 0),
            max(launch_ms + duration_ms) FILTER (output_rows > 0) - min(launch_ms) FILTER (output_rows > 0)
        ]::BIGINT[] AS times
    FROM runs LEFT JOIN good_tasks USING (app_id)
    WHERE exit_code = 0 AND end_ms IS NOT NULL
    GROUP BY app_id, name, start_ms, end_ms
)
SELECT * EXCLUDE same_rows,
    CASE target
        WHEN 'spill' THEN before_value >= 2147483648 AND after_value < before_value AND before_ms >= 2 * after_ms
        WHEN 'skew' THEN before_value >= 10 AND after_value < 10
        WHEN 'shuffle' THEN after_value < before_value AND before_ms >= 3 * after_ms
        ELSE before_value = 1 AND after_value >= 64 AND before_ms >= 5 * after_ms
    END AS met,
    same_rows
FROM (
    SELECT a.before_app_id, a.app_id, unnest(['spill', 'skew', 'shuffle', 'write']) AS target,
        unnest(b.amounts) AS before_value, unnest(a.amounts) AS after_value,
        unnest([coalesce(ms, 0) FOR ms IN b.times]) AS before_ms,
        unnest([coalesce(ms, 0) FOR ms IN a.times]) AS after_ms,
        a.written = b.written AS same_rows
    FROM measured a JOIN measured b ON b.app_id = a.before_app_id AND b.app_id <> a.app_id
)
