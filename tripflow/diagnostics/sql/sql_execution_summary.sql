-- with: stage_jobs
SELECT e.*, count(task_id) AS tasks, coalesce(sum(input_rows), 0)::BIGINT AS input_rows,
    coalesce(sum(output_rows), 0)::BIGINT AS output_rows,
    coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes,
    coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes
FROM (
    SELECT app_id, execution_id, first(description ORDER BY job_id) AS description, count(*) AS jobs,
        CASE WHEN bool_and(end_ms IS NOT NULL) THEN max(end_ms) - min(start_ms) END AS duration_ms
    FROM jobs WHERE execution_id IS NOT NULL GROUP BY ALL
) e
LEFT JOIN (SELECT * FROM tasks JOIN stage_jobs USING (app_id, stage_id)) USING (app_id, execution_id)
GROUP BY ALL
