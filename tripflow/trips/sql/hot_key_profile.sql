-- with: ruled_trips
SELECT key_name, key_value, count(*) AS trips, count(*) / (SELECT count(*) FROM ruled_trips) AS share,
    count(*) OVER (PARTITION BY key_name) AS distinct_values
FROM (
    UNPIVOT (
        SELECT rule AS fare_rule, pickup_zone, dropoff_zone, pickup_zone || ':' || dropoff_zone AS route
        FROM ruled_trips
    ) ON COLUMNS(*) INTO NAME key_name VALUE key_value
)
GROUP BY key_name, key_value
QUALIFY share >= 0.01
