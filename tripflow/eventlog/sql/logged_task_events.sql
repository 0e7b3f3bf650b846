-- with: logged_events
SELECT kind, position, (t ->> '/Finish Time')::BIGINT AS finish_ms,
    app_id, (t ->> '/Task ID')::BIGINT AS task_id, (e ->> '/Stage ID')::BIGINT AS stage_id,
    (e ->> '/Stage Attempt ID')::INTEGER AS stage_attempt, (t ->> '/Partition ID')::BIGINT AS partition_id,
    (t ->> '/Attempt')::INTEGER AS attempt, t ->> '/Executor ID' AS executor_id, (t ->> '/Failed')::BOOLEAN AS failed,
    e ->> '/Task End Reason/Reason' AS end_reason, (t ->> '/Launch Time')::BIGINT AS launch_ms,
    finish_ms - launch_ms AS duration_ms,
    (m ->> '/Executor Deserialize Time')::BIGINT AS deserialize_ms,
    (m ->> '/Executor Run Time')::BIGINT AS run_ms,
    (m ->> '/Executor CPU Time')::BIGINT AS cpu_ns,
    (m ->> '/JVM GC Time')::BIGINT AS gc_ms,
    (m ->> '/Memory Bytes Spilled')::BIGINT AS memory_spill_bytes,
    (m ->> '/Disk Bytes Spilled')::BIGINT AS disk_spill_bytes,
    (m ->> '/Shuffle Read Metrics/Remote Bytes Read')::BIGINT
        + (m ->> '/Shuffle Read Metrics/Local Bytes Read')::BIGINT AS shuffle_read_bytes,
    (m ->> '/Shuffle Read Metrics/Total Records Read')::BIGINT AS shuffle_read_rows,
    (m ->> '/Shuffle Read Metrics/Fetch Wait Time')::BIGINT AS fetch_wait_ms,
    (m ->> '/Shuffle Write Metrics/Shuffle Bytes Written')::BIGINT AS shuffle_write_bytes,
    (m ->> '/Input Metrics/Bytes Read')::BIGINT AS input_bytes,
    (m ->> '/Input Metrics/Records Read')::BIGINT AS input_rows,
    (m ->> '/Output Metrics/Bytes Written')::BIGINT AS output_bytes,
    (m ->> '/Output Metrics/Records Written')::BIGINT AS output_rows
FROM (
    SELECT *, json_extract(e, '/Task Info') AS t, json_extract(e, '/Task Metrics') AS m
    FROM logged_events WHERE kind IN ('TaskStart', 'TaskEnd')
)
