-- with: raw_trips
SELECT pickup_year, pickup_month, count(*) AS row_count, sum(passenger_count)::BIGINT AS passengers,
    sum(congestion_surcharge::DECIMAL(18, 2))::DOUBLE AS congestion_surcharges,
    sum(airport_fee::DECIMAL(18, 2))::DOUBLE AS airport_fees, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM raw_trips
WHERE pickup_year IS NOT NULL
GROUP BY ALL
