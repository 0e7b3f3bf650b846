SELECT * EXCLUDE is_stored, count(*) FILTER (is_stored) AS stored_count,
    count(*) FILTER (NOT is_stored) AS delivered_count
FROM (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, RatecodeID,
        payment_type, fare_amount, tip_amount, total_amount, true AS is_stored
    FROM trips WHERE pickup_year BETWEEN 2022 AND 2024
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
        try_cast(RateCodeID AS INTEGER), try_cast(payment_type AS INTEGER), fare_amount, tip_amount, total_amount, false
    FROM raw_trips_late
)
GROUP BY ALL
HAVING stored_count <> delivered_count
