-- with: raw_trips
WITH both_sides AS (
    SELECT *, (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount) AS trip
    FROM (SELECT *, false AS added FROM trips UNION ALL SELECT *, true FROM raw_trips WHERE pickup_year IS NOT NULL)
)
SELECT pickup_year, pickup_month, count(*) AS row_count, count(*) FILTER (added) AS added_rows,
    sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (
    SELECT * FROM both_sides
    QUALIFY NOT added OR row_number() OVER (PARTITION BY trip ORDER BY added, pickup_year, pickup_month) = 1
)
GROUP BY ALL
