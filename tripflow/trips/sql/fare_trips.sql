-- with: ruled_trips
SELECT * FROM ruled_trips WHERE pickup_year BETWEEN 2022 AND 2024 AND tpep_pickup_datetime IS NOT NULL
