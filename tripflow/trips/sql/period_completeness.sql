SELECT pickup_year, pickup_month, coalesce(found, 0) AS row_count,
    CASE WHEN expected IS NULL THEN 'unexpected' WHEN found IS NULL THEN 'missing' ELSE 'present' END AS status
FROM (SELECT pickup_year, pickup_month, count(*) AS found FROM trips GROUP BY ALL)
FULL JOIN (
    SELECT (2019 + n // 12)::INTEGER AS pickup_year, (1 + n % 12)::INTEGER AS pickup_month, true AS expected
    FROM range(72) months(n)
) USING (pickup_year, pickup_month)
