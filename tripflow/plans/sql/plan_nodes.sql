-- The nodes of every plan's live tree, one row each.
WITH lines AS (
    SELECT app_id, execution_id, plan_version, is_last,
        unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS n
    FROM (
        SELECT *, string_split(plan_text, chr(10)) AS all_lines,
            plan_version = max(plan_version) OVER (PARTITION BY app_id, execution_id) AS is_last
        FROM sql_plans
    )
), live AS (
    SELECT * FROM lines
    QUALIFY NOT bool_or(line = '' OR contains(line, '== Initial Plan =='))
        OVER (PARTITION BY app_id, execution_id, plan_version ORDER BY n)
)
SELECT app_id, execution_id, plan_version, is_last, n, length(part.indent) AS indent, part.operator AS operator_name,
    part.id::INTEGER AS node_id,
    try_cast(part.size AS DOUBLE) * pow(1024, list_position(['B', 'KiB', 'MiB', 'GiB', 'TiB'], part.unit) - 1) AS size
FROM (
    SELECT *, regexp_extract(
        line, '^([ :+-]*)(?:\* )?([A-Za-z]+).*? \((\d+)\)(?:, Statistics\(sizeInBytes=(\S+) ([KMGT]iB|B)\b.*\))?$',
        ['indent', 'operator', 'id', 'size', 'unit']
    ) AS part
    FROM live WHERE NOT contains(line, '==')
)
WHERE part.id <> ''
