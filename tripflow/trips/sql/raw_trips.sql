-- Every delivered row in the columns of the trip table; the period is null outside monthly files.
SELECT
    try_cast(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    try_cast(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance,
    try_cast(trunc(RatecodeID) AS INTEGER) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
    try_cast(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee AS airport_fee,
    CASE WHEN monthly THEN substr(source_file, 7, 4)::INTEGER END AS pickup_year,
    CASE WHEN monthly THEN substr(source_file, 12, 2)::INTEGER END AS pickup_month
FROM (
    SELECT *, regexp_full_match(source_file, 'trips_\d{4}-(0[1-9]|1[0-2])\.parquet') AS monthly
    FROM (
        SELECT * REPLACE (try_cast(trim(congestion_surcharge) AS DOUBLE) AS congestion_surcharge)
        FROM raw_trips_early
        UNION ALL BY NAME
        SELECT * FROM raw_trips_late
    )
)
