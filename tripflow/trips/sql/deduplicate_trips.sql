SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count,
    trip_distance, fare_amount, tip_amount, total_amount, pickup_year, pickup_month
FROM trips
QUALIFY row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
    ORDER BY pickup_year, pickup_month, trip_distance NULLS LAST,
        passenger_count NULLS FIRST, fare_amount NULLS FIRST, tip_amount NULLS FIRST
) = 1
