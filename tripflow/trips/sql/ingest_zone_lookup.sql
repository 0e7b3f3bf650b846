WITH records AS (
    SELECT list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM zone_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_lines) AND line <> ''
)
SELECT CASE WHEN regexp_full_match(fields[1], '[+-]?\d+') THEN try_cast(fields[1] AS BIGINT) END AS LocationID,
    fields[2] AS Borough, fields[3] AS Zone, fields[4] AS service_zone
FROM records
