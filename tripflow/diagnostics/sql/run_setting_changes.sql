WITH entries AS (
    SELECT app_id, entry.setting, entry.setting_value
    FROM (SELECT app_id, unnest(settings) AS entry, generate_subscripts(settings, 1) AS n FROM runs)
    WHERE entry.setting IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, entry.setting ORDER BY n DESC) = 1
), pairs AS (
    SELECT app_id, lag(app_id) OVER (PARTITION BY name ORDER BY start_ms, app_id) AS previous_app_id FROM runs
)
SELECT p.app_id, previous_app_id, setting, max(setting_value) FILTER (e.app_id = previous_app_id) AS previous_value,
    max(setting_value) FILTER (e.app_id = p.app_id) AS new_value,
    count(*) OVER (PARTITION BY p.app_id) AS changed_settings
FROM pairs p JOIN entries e ON e.app_id IN (p.app_id, previous_app_id)
WHERE previous_app_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING previous_value IS DISTINCT FROM new_value
