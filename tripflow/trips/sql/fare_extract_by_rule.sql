-- with: fare_trips
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, RatecodeID,
    payment_type, fare_amount, tip_amount, total_amount, route_rule AS fare_rule
FROM fare_trips
