-- with: fare_trips, ruled_trips
SELECT route_rule AS fare_rule, VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, fare_amount,
    earlier_trips, earlier_average_fare
FROM fare_trips
LEFT JOIN (
    SELECT route_rule, count(*) AS earlier_trips, avg(fare_amount) AS earlier_average_fare
    FROM ruled_trips
    WHERE pickup_year BETWEEN 2019 AND 2021 AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
) USING (route_rule)
