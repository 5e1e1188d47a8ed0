"""Expected results of the temperature queries, as DuckDB SQL."""

TEMPERATURE_FAHRENHEIT = """
SELECT series_id, celsius, list_transform(celsius, lambda c: c::BIGINT * 9 // 5 + 32) AS fahrenheit
FROM temperatures
"""

TEMPERATURE_HIGH_READINGS = (
    "SELECT series_id, list_filter(celsius, lambda c: c > 38) AS high FROM temperatures"
)

TEMPERATURE_THRESHOLD_FLAG = """
SELECT series_id,
       CASE WHEN list_contains(celsius, 38) THEN true
            WHEN list_count(celsius) = len(celsius) THEN false END AS threshold
FROM temperatures
"""

TEMPERATURE_MEAN_FAHRENHEIT = """
SELECT series_id, len(celsius)::INT AS n_readings,
       CASE WHEN len(celsius) > 0 AND list_count(celsius) = len(celsius)
            THEN (list_sum(celsius) // len(celsius) * 9 // 5 + 32)::BIGINT END AS avg_fahrenheit
FROM temperatures
"""

TEMPERATURE_SINGLE_READINGS = """
SELECT series_id, generate_subscripts(celsius, 1)::INT AS reading_no, unnest(celsius) AS reading
FROM temperatures
"""
