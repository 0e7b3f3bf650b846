SELECT app_id, name,
    CASE WHEN end_ms IS NULL THEN 'unfinished' WHEN exit_code <> 0 THEN 'failed' ELSE 'completed' END AS status,
    end_ms - start_ms AS duration_ms, (SELECT count(*) FROM jobs j WHERE j.app_id = r.app_id) AS jobs,
    count(task_id) AS tasks, count(*) FILTER (failed) AS failed_tasks,
    coalesce(sum(input_bytes), 0)::BIGINT AS input_bytes,
    coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes,
    coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes, coalesce(sum(output_rows), 0)::BIGINT AS output_rows
FROM runs r LEFT JOIN tasks USING (app_id)
GROUP BY r.app_id, name, start_ms, end_ms, exit_code
