-- with: good_tasks
WITH measured AS (
    SELECT app_id, lag(app_id) OVER (PARTITION BY name ORDER BY start_ms, app_id) AS before_app_id,
        end_ms - start_ms AS took, coalesce(sum(disk_spill_bytes), 0) AS spilled,
        coalesce(sum(shuffle_write_bytes), 0) AS shuffled, coalesce(sum(output_rows), 0) AS written,
        coalesce(sum(duration_ms) FILTER (shuffle_read_bytes > 0), 0) AS reading_ms,
        count(*) FILTER (output_rows > 0) AS writers,
        max(launch_ms + duration_ms) FILTER (output_rows > 0) - min(launch_ms) FILTER (output_rows > 0) AS writing_ms
    FROM runs LEFT JOIN good_tasks USING (app_id)
    WHERE exit_code = 0 AND end_ms IS NOT NULL
    GROUP BY app_id, name, start_ms, end_ms
)
SELECT a.app_id, a.before_app_id,
    b.spilled >= 2147483648 AND a.spilled < b.spilled AND b.took >= 2 * a.took AS spill_target,
    a.shuffled < b.shuffled AND b.reading_ms >= 3 * a.reading_ms AS shuffle_target,
    b.writers = 1 AND a.writers >= 64 AND b.writing_ms >= 5 * a.writing_ms AS write_target,
    a.written = b.written AS same_rows
FROM measured a JOIN measured b ON b.app_id = a.before_app_id
