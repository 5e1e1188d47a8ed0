"""Expected results of the route summary queries, as DuckDB SQL."""

ROUTE_SUMMARY_PARQUET_JOB = "SELECT * FROM route_summaries"

COUNTRY_TRAFFIC_BALANCE = """
WITH pairs AS (
    SELECT *, dest_country_name = origin_country_name AS is_domestic FROM route_summaries
    WHERE is_domestic IS NOT NULL
), ends AS (
    SELECT dest_country_name AS country, if(is_domestic, 'domestic', 'in') AS direction, flight_count FROM pairs
    UNION ALL
    SELECT origin_country_name, 'out', flight_count FROM pairs WHERE NOT is_domestic
)
SELECT country,
       coalesce(sum(flight_count) FILTER (direction = 'in'), 0)::BIGINT AS inbound,
       coalesce(sum(flight_count) FILTER (direction = 'out'), 0)::BIGINT AS outbound,
       coalesce(sum(flight_count) FILTER (direction = 'domestic'), 0)::BIGINT AS domestic
FROM ends GROUP BY ALL
"""
