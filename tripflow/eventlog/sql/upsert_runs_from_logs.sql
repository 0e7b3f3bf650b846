-- with: log_runs
SELECT app_id, merged.*,
    CASE WHEN is_new THEN 'inserted' WHEN merged IS DISTINCT FROM before THEN 'updated' ELSE 'kept' END AS merge_action
FROM (
    SELECT app_id, r.start_ms IS NULL AS is_new,
        {name: r.name, start_ms: r.start_ms, end_ms: r.end_ms, exit_code: r.exit_code} AS before,
        {name: coalesce(l.name, r.name), start_ms: coalesce(l.start_ms, r.start_ms),
            end_ms: coalesce(l.end_ms, r.end_ms), exit_code: coalesce(l.exit_code, r.exit_code)} AS merged
    FROM runs r FULL JOIN log_runs l USING (app_id)
)
WHERE merged.name IS NOT NULL AND merged.start_ms IS NOT NULL
