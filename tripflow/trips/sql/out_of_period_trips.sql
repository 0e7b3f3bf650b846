SELECT pickup_year, pickup_month, year(tpep_pickup_datetime)::INTEGER AS actual_year,
    month(tpep_pickup_datetime)::INTEGER AS actual_month,
    date_diff('month', tpep_pickup_datetime, make_date(pickup_year, pickup_month, 1))::INTEGER AS months_late,
    count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM trips
WHERE date_trunc('month', tpep_pickup_datetime) <> make_date(pickup_year, pickup_month, 1)
GROUP BY ALL
