SELECT *,
    coalesce(PULocationID::VARCHAR, 'UNKNOWN') AS pickup_zone,
    coalesce(DOLocationID::VARCHAR, 'UNKNOWN') AS dropoff_zone,
    CASE WHEN RatecodeID = 1 THEN 'STANDARD' ELSE 'SPECIAL:' || coalesce(RatecodeID::VARCHAR, 'UNKNOWN') END AS rule,
    CASE WHEN RatecodeID = 1 THEN rule ELSE rule || ':' || pickup_zone || ':' || dropoff_zone END AS route_rule
FROM trips
