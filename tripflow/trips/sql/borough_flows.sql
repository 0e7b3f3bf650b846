SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers,
    sum(fare_amount::DECIMAL(18, 2))::DOUBLE AS fares, sum(tip_amount::DECIMAL(18, 2))::DOUBLE AS tips,
    sum(tolls_amount::DECIMAL(18, 2))::DOUBLE AS tolls, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
    avg(trip_distance) AS average_distance
FROM trips
JOIN zones p ON p.LocationID = PULocationID
JOIN zones d ON d.LocationID = DOLocationID
WHERE pickup_year BETWEEN 2019 AND 2024
GROUP BY ALL
