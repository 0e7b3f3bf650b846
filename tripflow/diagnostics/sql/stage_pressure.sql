SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
    count(*) FILTER (attempt > 0) AS retried_tasks, coalesce(sum(memory_spill_bytes), 0)::BIGINT AS memory_spill_bytes,
    coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes,
    count(*) FILTER (disk_spill_bytes > 0) / count(*) AS spilling_share,
    CASE WHEN sum(duration_ms) > 0 THEN coalesce(sum(gc_ms), 0) / sum(duration_ms) END AS gc_share,
    CASE WHEN sum(duration_ms) > 0 THEN coalesce(sum(fetch_wait_ms), 0) / sum(duration_ms) END AS fetch_wait_share,
    CASE WHEN sum(duration_ms) > 0 THEN coalesce(sum(cpu_ns), 0) / 1e6 / sum(duration_ms) END AS cpu_share,
    sum(greatest(duration_ms - run_ms - coalesce(deserialize_ms, 0), 0))::BIGINT AS scheduler_delay_ms
FROM tasks
GROUP BY ALL
