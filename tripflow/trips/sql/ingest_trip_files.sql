-- with: raw_trips
SELECT * FROM raw_trips WHERE pickup_year BETWEEN 2019 AND 2024
