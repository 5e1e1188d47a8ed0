"""DuckDB reference SQL for the expected results of the fire-call queries."""


def _parse_date_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {column} NOT LIKE '%/0000'
               THEN try_strptime({column}, '%m/%d/%Y') END"""


_CALL_YEAR = f"year({_parse_date_sql('call_date')})::INT"

_AVAILABLE_AT = """
CASE WHEN regexp_full_match(available_dt_tm, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2])(:[0-5][0-9]){2} [AaPp][Mm]')
          AND available_dt_tm NOT LIKE '%/0000 %'
     THEN try_strptime(upper(available_dt_tm), '%m/%d/%Y %I:%M:%S %p') END
"""

FIRE_CALLS_ANALYSIS_JOB = """
SELECT count(*) AS n_rows, count(DISTINCT call_type) AS distinct_call_types,
       sum(num_alarms)::BIGINT AS total_alarms,
       avg(minutes) AS avg_delay, min(minutes) AS min_delay, max(minutes) AS max_delay
FROM (SELECT *, if(isfinite(delay), delay, NULL) AS minutes FROM fire_calls)
"""

FIRE_NON_MEDICAL_CALLS = """
SELECT incident_number, available_dt_tm, call_type FROM fire_calls WHERE call_type <> 'Medical Incident'
"""

FIRE_CALL_TYPES = (
    "SELECT DISTINCT call_type FROM fire_calls WHERE call_type IS NOT NULL"
)

FIRE_SLOW_RESPONSES = """
SELECT call_number, unit_id, delay AS response_delayed_in_mins FROM fire_calls WHERE delay > 5 AND isfinite(delay)
"""

FIRE_CALL_TIMESTAMPS = f"""
SELECT call_number, unit_id, {_parse_date_sql("call_date")} AS incident_date, {_parse_date_sql("watch_date")} AS on_watch_date,
       {_AVAILABLE_AT} AS available_at
FROM fire_calls
"""

FIRE_CALL_YEARS = f"SELECT DISTINCT {_CALL_YEAR} AS call_year FROM fire_calls ORDER BY call_year NULLS FIRST"

FIRE_TOP_CALL_TYPES = """
SELECT call_type, count(*) AS n_rows FROM fire_calls WHERE call_type IS NOT NULL
GROUP BY ALL ORDER BY n_rows DESC, call_type LIMIT 10
"""

FIRE_SLOWEST_NEIGHBORHOODS = f"""
SELECT call_year, neighborhood, count(*) AS n_slow, avg(delay) AS avg_slow_delay,
       dense_rank() OVER (PARTITION BY call_year ORDER BY count(*) DESC)::INT AS slow_rank
FROM (SELECT *, {_CALL_YEAR} AS call_year FROM fire_calls)
WHERE delay > 5 AND isfinite(delay) AND neighborhood IS NOT NULL AND call_year IS NOT NULL
GROUP BY call_year, neighborhood
QUALIFY slow_rank <= 3
"""

FIRE_CALL_ROLLUP = f"""
SELECT call_number, list_sort(list_distinct(list(unit_id))) AS units, max(num_alarms) AS max_alarms,
       min(delay) FILTER (isfinite(delay)) AS first_response_mins, max({_AVAILABLE_AT}) AS cleared_at
FROM fire_calls WHERE call_number IS NOT NULL GROUP BY call_number
"""

FIRE_CALLS_QUALITY_PROFILE = """
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(delay = 0, 0, delay) AS delay) FROM fire_calls)
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT column_name, count(name) AS n_rows, count(name) - count(cell) AS n_null,
       count(*) FILTER (trim(cell, ' ') = '') AS n_blank, count(DISTINCT cell) AS n_distinct
FROM (DESCRIBE fire_calls) LEFT JOIN cells ON name = column_name
GROUP BY ALL
"""

FIRE_CALLS_LATEST_ROWS = f"""
SELECT row_id, count(*) OVER (PARTITION BY row_id) AS n_copies, available_at, delay, call_final_disposition
FROM (SELECT *, {_AVAILABLE_AT} AS available_at FROM fire_calls WHERE row_id IS NOT NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_id
    ORDER BY available_at DESC NULLS LAST, delay DESC NULLS LAST, call_final_disposition DESC NULLS LAST
)
"""

FIRE_CALLS_PARTITION_REWRITE = f"""
SELECT {_CALL_YEAR} AS call_year, call_number, unit_id, call_date, call_final_disposition
FROM fire_calls WHERE (call_year >= 2021 AND call_final_disposition = 'Logged Twice') IS NOT TRUE
"""
