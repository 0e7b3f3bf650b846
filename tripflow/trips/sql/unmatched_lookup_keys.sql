SELECT column_name, key_value, count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (
    SELECT 'PULocationID' AS column_name, PULocationID AS key_value, total_amount
    FROM trips ANTI JOIN zones ON LocationID = PULocationID
    UNION ALL
    SELECT 'DOLocationID', DOLocationID, total_amount FROM trips ANTI JOIN zones ON LocationID = DOLocationID
    UNION ALL
    SELECT 'RatecodeID', RatecodeID, total_amount FROM trips WHERE RatecodeID NOT IN (1, 2, 3, 4, 5, 6, 99)
)
GROUP BY ALL
