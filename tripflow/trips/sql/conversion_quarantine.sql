WITH numbers AS (
    UNPIVOT (
        SELECT source_file, VendorID::DOUBLE AS VendorID, passenger_count, RatecodeID,
            payment_type::DOUBLE AS payment_type
        FROM raw_trips_early
        UNION ALL
        SELECT source_file, VendorID, passenger_count, RateCodeID, payment_type FROM raw_trips_late
    ) ON COLUMNS(* EXCLUDE source_file) INTO NAME column_name VALUE number
)
SELECT source_file, column_name, problem, count(*) AS row_count
FROM (
    SELECT source_file, column_name,
        CASE WHEN try_cast(trunc(number) AS INTEGER) IS NULL THEN 'unconvertible'
            WHEN number <> trunc(number) THEN 'truncated' END AS problem
    FROM numbers
    UNION ALL
    SELECT source_file, 'congestion_surcharge', 'unconvertible'
    FROM raw_trips_early
    WHERE congestion_surcharge IS NOT NULL AND try_cast(trim(congestion_surcharge) AS DOUBLE) IS NULL
    UNION ALL
    SELECT source_file, 'source_file', 'unknown_file'
    FROM (SELECT source_file FROM raw_trips_early UNION ALL SELECT source_file FROM raw_trips_late)
    WHERE NOT regexp_full_match(source_file, 'trips_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
)
WHERE problem IS NOT NULL
GROUP BY ALL
