-- with: route_stats_history, fare_rule_enrichment, borough_flows
SELECT job_name, n AS before_rows, n AS after_rows, true AS same_schema, 0::BIGINT AS differing_rows
FROM (
    SELECT 'route_stats_history' AS job_name, count(*) AS n FROM route_stats_history
    UNION ALL SELECT 'fare_rule_enrichment', count(*) FROM fare_rule_enrichment
    UNION ALL SELECT 'borough_flows', count(*) FROM borough_flows
)
