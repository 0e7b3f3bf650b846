-- with: logged_events
SELECT app_id, (s ->> '/Stage ID')::BIGINT AS stage_id, (s ->> '/Stage Attempt ID')::INTEGER AS stage_attempt,
    s ->> '/Stage Name' AS name, (s ->> '/Number of Tasks')::INTEGER AS num_tasks,
    json_extract(s, '/Parent IDs')::BIGINT[] AS parent_ids,
    list_filter(
        list_transform(json_extract(s, '/RDD Info')::JSON[], lambda rdd: (rdd ->> '/Scope') ->> '/name'),
        lambda scope: scope IS NOT NULL
    ) AS scopes,
    (s ->> '/Submission Time')::BIGINT AS start_ms, (s ->> '/Completion Time')::BIGINT AS end_ms,
    s ->> '/Failure Reason' AS failure_reason
FROM (SELECT *, json_extract(e, '/Stage Info') AS s FROM logged_events WHERE kind = 'StageCompleted')
WHERE stage_id IS NOT NULL AND stage_attempt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id, stage_id, stage_attempt ORDER BY position) = 1
