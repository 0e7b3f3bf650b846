-- with: fare_trips
SELECT rule AS fare_rule, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    RatecodeID, payment_type, fare_amount, tip_amount, total_amount,
    CASE WHEN RatecodeID IS NULL THEN 'Unknown' ELSE
        CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            WHEN 99 THEN 'Other' END
    END AS rule_description
FROM fare_trips
