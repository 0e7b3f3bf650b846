SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
    count(*) AS copies, count(DISTINCT (pickup_year, pickup_month)) AS periods,
    count(DISTINCT [trip_distance]) AS distances, periods > 1 OR distances > 1 AS survivor_matters
FROM trips
GROUP BY 1, 2, 3, 4, 5, 6
HAVING copies > 1
