-- with: raw_trips
WITH loaded AS (
    SELECT pickup_year, pickup_month, CASE WHEN is_stored THEN 'replaced' ELSE 'added' END AS origin, total_amount
    FROM raw_trips
    LEFT JOIN (SELECT DISTINCT pickup_year, pickup_month, true AS is_stored FROM trips)
        USING (pickup_year, pickup_month)
    WHERE pickup_year IS NOT NULL AND (is_stored IS NULL OR (pickup_year = 2024 AND pickup_month >= 10))
)
SELECT pickup_year, pickup_month, origin, count(*) AS row_count, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (
    SELECT * FROM loaded
    UNION ALL
    SELECT pickup_year, pickup_month, 'kept', total_amount FROM trips ANTI JOIN loaded USING (pickup_year, pickup_month)
)
GROUP BY ALL
