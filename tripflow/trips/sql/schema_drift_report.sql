WITH target AS (
    SELECT column_name AS target_name, column_type AS target_type
    FROM (DESCRIBE SELECT * EXCLUDE (pickup_year, pickup_month) FROM trips)
), filled AS (
    SELECT source_file, column_name, column_type, filled_rows
    FROM (
        UNPIVOT (SELECT source_file, count(COLUMNS(* EXCLUDE source_file)) FROM raw_trips_early GROUP BY 1)
        ON COLUMNS(* EXCLUDE source_file) INTO NAME column_name VALUE filled_rows
    ) JOIN (DESCRIBE raw_trips_early) USING (column_name)
    UNION ALL
    SELECT source_file, column_name, column_type, filled_rows
    FROM (
        UNPIVOT (SELECT source_file, count(COLUMNS(* EXCLUDE source_file)) FROM raw_trips_late GROUP BY 1)
        ON COLUMNS(* EXCLUDE source_file) INTO NAME column_name VALUE filled_rows
    ) JOIN (DESCRIBE raw_trips_late) USING (column_name)
), wanted AS (
    SELECT source_file, unnest((SELECT list(target) FROM target), recursive := true)
    FROM (SELECT DISTINCT source_file FROM filled)
)
SELECT coalesce(w.source_file, f.source_file) AS source_file, coalesce(target_name, f.column_name) AS column_name,
    f.column_name AS source_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS source_type,
    CASE WHEN f.column_name IS NULL THEN 'missing' WHEN target_name IS NULL THEN 'extra'
        WHEN column_type <> target_type THEN 'retyped' WHEN f.column_name <> target_name THEN 'respelled'
        ELSE 'same' END AS status,
    coalesce(filled_rows, 0) AS filled_rows
FROM wanted w FULL JOIN filled f ON w.source_file = f.source_file AND lower(target_name) = lower(f.column_name)
