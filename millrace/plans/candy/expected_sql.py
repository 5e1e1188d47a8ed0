"""DuckDB reference SQL for the expected results of the candy queries."""

CANDY_TOTALS = """
SELECT 'all' AS report, state_code, color, sum(candy_count)::BIGINT AS total
FROM candy_counts GROUP BY ALL
UNION ALL
SELECT 'state', state_code, color, sum(candy_count)::BIGINT
FROM candy_counts WHERE state_code = 'CA' GROUP BY ALL
ORDER BY report, total DESC NULLS LAST
"""

CANDY_STATE_COLOR_GRID = """
WITH combinations AS (
    SELECT state_code, unnest((SELECT list(DISTINCT color) FROM candy_counts WHERE color IS NOT NULL)) AS color
    FROM (SELECT DISTINCT state_code FROM candy_counts WHERE state_code IS NOT NULL)
)
SELECT g.state_code, g.color, count(c.color) AS n_tallies, coalesce(sum(c.candy_count), 0)::BIGINT AS total
FROM combinations g LEFT JOIN candy_counts c ON c.state_code = g.state_code AND c.color = g.color
GROUP BY ALL
"""
