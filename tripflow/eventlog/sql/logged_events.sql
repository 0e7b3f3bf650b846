-- Each distinct line of a log; kind is null where the line is no event.
SELECT regexp_extract(log_path, '^eventlog_v2_([^/]+)/', 1) AS app_id,
    [regexp_extract(log_path, '/events_(\d+)_', 1)::BIGINT, line_no] AS position,
    CASE WHEN json_valid(line) THEN line::JSON END AS e,
    CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '/Event') = 'VARCHAR'
        THEN regexp_extract(e ->> '/Event', 'SparkListener(.*)', 1) END AS kind
FROM (
    SELECT DISTINCT * FROM event_log
    WHERE regexp_full_match(log_path, 'eventlog_v2_[^/]+/events_\d+_[^/]+')
        AND regexp_extract(log_path, '^eventlog_v2_([^/]+)/', 1) = regexp_extract(log_path, '/events_\d+_(.*)', 1)
)
