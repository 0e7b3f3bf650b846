SELECT pickup_year, pickup_month, count(*) AS row_count,
    count(*) - count(tpep_pickup_datetime) AS null_pickup_time,
    count(*) - count(PULocationID) AS null_pickup_zone,
    count(*) - count(DOLocationID) AS null_dropoff_zone,
    count(PULocationID + DOLocationID) AS with_both_zones,
    count(PULocationID + DOLocationID) FILTER (tpep_pickup_datetime IS NOT NULL) AS with_time_and_zones
FROM trips
GROUP BY ALL
