-- with: routed_trips
SELECT pickup_year, pickup_month, PULocationID, DOLocationID, count(*) AS trips,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue, avg(trip_distance) AS average_distance
FROM (
    SELECT * FROM routed_trips
    QUALIFY row_number() OVER (
        PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
        ORDER BY pickup_year, pickup_month, trip_distance NULLS LAST
    ) = 1
)
GROUP BY ALL
