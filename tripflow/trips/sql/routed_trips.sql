SELECT * FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
