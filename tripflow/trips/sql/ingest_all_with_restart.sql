-- with: ingest_trip_files, ingest_zone_lookup
SELECT 'trips' AS table_name, pickup_year, pickup_month, count(*) AS row_count
FROM ingest_trip_files GROUP BY ALL
UNION ALL
SELECT 'zones', NULL, NULL, count(*) FROM ingest_zone_lookup
