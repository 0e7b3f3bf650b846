SELECT * FROM (SELECT app_id, unnest(stage_ids) AS stage_id, job_id, description, execution_id FROM jobs)
QUALIFY row_number() OVER (PARTITION BY app_id, stage_id ORDER BY job_id) = 1
