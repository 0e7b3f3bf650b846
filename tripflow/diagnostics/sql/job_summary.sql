-- with: stage_jobs
SELECT app_id, job_id, description, outcome, end_ms - start_ms AS duration_ms,
    len(list_distinct(stage_ids)) AS listed_stages, count(DISTINCT stage_id) AS run_stages,
    listed_stages - run_stages AS skipped_stages, count(stage_id) AS tasks, count(*) FILTER (failed) AS failed_tasks,
    coalesce(sum(took), 0)::BIGINT AS task_ms
FROM jobs
LEFT JOIN (
    SELECT app_id, job_id, stage_id, failed, duration_ms AS took FROM tasks JOIN stage_jobs USING (app_id, stage_id)
) USING (app_id, job_id)
GROUP BY app_id, job_id, description, outcome, start_ms, end_ms, stage_ids
