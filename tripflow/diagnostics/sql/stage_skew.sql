-- with: good_tasks
SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, count(*) FILTER (read_bytes > 0) AS tasks_with_input,
    coalesce(max(duration_ms) / nullif(median(duration_ms), 0), max(duration_ms) * tasks / nullif(sum(duration_ms), 0))
        AS time_ratio,
    coalesce(max(read_bytes) / nullif(median(read_bytes), 0), max(read_bytes) * tasks / nullif(sum(read_bytes), 0))
        AS data_ratio,
    coalesce(time_ratio >= 10, false) AS time_skew, coalesce(data_ratio >= 10, false) AS data_skew,
    first(partition_id ORDER BY read_bytes DESC, partition_id) FILTER (read_bytes > 0) AS hot_partition_id,
    max(read_bytes) / nullif(sum(read_bytes), 0) AS hot_share
FROM good_tasks
GROUP BY 1, 2, 3
