SELECT s.*, count(task_id) AS tasks, coalesce(sum(shuffle_read_bytes), 0)::BIGINT AS shuffle_read_bytes,
    coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes,
    coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes
FROM (
    SELECT app_id, stage_id,
        (row_number() OVER (PARTITION BY app_id ORDER BY wall_ms DESC, stage_id))::INTEGER AS stage_rank,
        attempts, failed_attempts, wall_ms,
        CASE WHEN end_ms > start_ms THEN wall_ms / (end_ms - start_ms) END AS run_share
    FROM (
        SELECT app_id, stage_id, count(*) AS attempts, count(failure_reason) AS failed_attempts,
            coalesce(sum(end_ms - start_ms), 0)::BIGINT AS wall_ms
        FROM stages GROUP BY ALL
    ) LEFT JOIN runs USING (app_id)
) s
LEFT JOIN tasks USING (app_id, stage_id)
GROUP BY ALL
