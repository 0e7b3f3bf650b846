SELECT VendorID AS vendor_id, strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_at,
    strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_at,
    PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
    passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM trips
WHERE pickup_year IN (2023, 2024) AND tpep_pickup_datetime IS NOT NULL
