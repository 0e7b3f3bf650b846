-- with: good_tasks
SELECT app_id, stage_id, stage_attempt, tasks, cores, greatest(256, 4 * cores, tasks) AS advised_partitions,
    shuffled / tasks AS bytes_per_task, shuffled / advised_partitions AS advised_bytes_per_task,
    CASE WHEN cores > 0 THEN (advised_partitions + cores - 1) // cores END AS advised_waves
FROM (
    SELECT *, (
        SELECT coalesce(sum(cores), 0)::BIGINT FROM executors e
        WHERE e.app_id = s.app_id AND added_ms <= began AND coalesce(removed_ms > began, true)
    ) AS cores
    FROM (
        SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, sum(shuffle_read_bytes) AS shuffled,
            min(launch_ms) AS began
        FROM good_tasks GROUP BY ALL
        HAVING shuffled > 0 AND 2 * count(*) FILTER (disk_spill_bytes > 0) >= count(*)
    ) s
)
