SELECT PULocationID, DOLocationID, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID
QUALIFY estimated_trips >= 0.0025 * total_rows
