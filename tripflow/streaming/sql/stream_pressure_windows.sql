-- with: logged_task_events
SELECT app_id, floor(finish_ms / 60000)::BIGINT * 60000 AS window_start_ms, count(*) AS tasks,
    count(*) FILTER (failed) AS failed_tasks, coalesce(sum(duration_ms), 0)::BIGINT AS task_ms,
    coalesce(sum(gc_ms), 0)::BIGINT AS gc_ms, coalesce(sum(fetch_wait_ms), 0)::BIGINT AS fetch_wait_ms,
    coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes
FROM logged_task_events
WHERE kind = 'TaskEnd' AND finish_ms IS NOT NULL AND end_reason IS DISTINCT FROM 'Resubmitted'
GROUP BY ALL
