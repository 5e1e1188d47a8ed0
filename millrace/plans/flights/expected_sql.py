"""DuckDB reference SQL defining the expected results of the flight queries."""

FLIGHT_TIME = """
CASE WHEN regexp_full_match(date_code, '[0-9]{4}([01][0-9]|2[0-3])[0-5][0-9]')
     THEN try_strptime('1970' || date_code, '%Y%m%d%H%M') END
"""

_HUBS = "['SEA', 'SFO', 'JFK', 'DEN', 'ORD', 'LAX', 'ATL']"
_NEW_YEAR_MORNING_FILTER = "origin = 'SEA' AND destination = 'SFO' AND starts_with(date_code, '01010') AND delay > 0"

FLIGHTS_LONG_DISTANCE = """
SELECT distance, origin, destination FROM flights WHERE distance > 1000 ORDER BY distance DESC
"""

FLIGHTS_WORST_SFO_ORD = f"""
SELECT {FLIGHT_TIME} AS flight_time, delay, origin, destination
FROM flights WHERE origin = 'SFO' AND destination = 'ORD' AND delay > 120
ORDER BY delay DESC, flight_time NULLS LAST LIMIT 10
"""

ORIGIN_WORST_FLIGHTS = """
SELECT *, dense_rank() OVER (PARTITION BY origin ORDER BY delay DESC)::INT AS delay_rank
FROM flights WHERE origin IS NOT NULL AND delay IS NOT NULL
QUALIFY delay_rank <= 3
"""

FLIGHTS_UNION_SLICE = (
    f"FROM flights UNION ALL FROM flights WHERE {_NEW_YEAR_MORNING_FILTER}"
)

FLIGHT_STATUS_LABELS = f"""
SELECT * EXCLUDE (delay), if(delay > 10, 'delayed', 'on-time') AS flight_status
FROM flights WHERE {_NEW_YEAR_MORNING_FILTER}
"""

CUBE_BATCH_FUNCTION = """
SELECT origin, delay, try_cast(delay::HUGEINT * delay * delay AS BIGINT) AS delay_cubed FROM flights
"""

FLIGHT_ORIGIN_VIEWS = """
SELECT if(origin = 'SFO', 'global', 'session') AS view_scope, * FROM flights WHERE origin IN ('SFO', 'JFK')
"""

ROUTE_DELAY_TABLE = f"""
SELECT origin, destination, sum(delay)::BIGINT AS total_delays
FROM flights WHERE list_contains({_HUBS}, origin) GROUP BY ALL
"""


def _month_columns_sql(label: str, prefix: str) -> str:
    """Build a month's mean and max delay columns, rounding in integer hundredths to avoid float error on ties."""
    total, count, max_delay = (
        f"{f}(delay) FILTER (date_code LIKE '{prefix}%')"
        for f in ("sum", "count", "max")
    )
    hundredths = (
        f"sign({total}) * ((200 * abs({total}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"(({hundredths})::BIGINT * 0.01)::DECIMAL(12, 2) AS {label}_avg_delay, {max_delay} AS {label}_max_delay"


FLIGHT_MONTHLY_PIVOT = f"""
SELECT destination, {_month_columns_sql("jan", "01")}, {_month_columns_sql("feb", "02")}
FROM flights WHERE origin = 'SEA' GROUP BY destination
"""

ORIGIN_DELAY_TREND = f"""
SELECT origin, flight_date, count(*) AS n_flights, avg(delay) AS avg_delay,
       sum(sum(delay)) OVER last_week / sum(count(*)) OVER last_week AS week_avg_delay
FROM (SELECT *, ({FLIGHT_TIME})::DATE AS flight_date FROM flights)
WHERE origin IS NOT NULL AND delay IS NOT NULL AND flight_date IS NOT NULL
GROUP BY origin, flight_date
WINDOW last_week AS (PARTITION BY origin ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

FLIGHT_DELAY_HISTOGRAM = """
SELECT delay_minutes, count(delay) AS n_flights, sum(count(delay)) OVER (ORDER BY delay_minutes)::BIGINT AS n_up_to
FROM range(-60, 361) minutes (delay_minutes)
LEFT JOIN (SELECT delay FROM flights WHERE delay IS NOT NULL) ON delay_minutes = least(greatest(delay, -60), 360)
GROUP BY delay_minutes
"""

SQUARES_REUSE_JOB = """
SELECT unnest(['memory', 'disk', 'view']) AS kept_as, count(*) AS n_rows, count(square) AS n_squares,
       max(square) AS max_square, sum(square)::DECIMAL(38, 0) AS sum_squares
FROM (SELECT delay::BIGINT * delay AS square FROM flights)
"""

FLIGHTS_WITH_ORIGIN_AIRPORT = """
SELECT flights.*, city AS origin_city, state_code AS origin_state FROM flights JOIN airports ON origin = airport_code
"""

FLIGHTS_UNLISTED_DESTINATION = (
    "SELECT * FROM flights ANTI JOIN airports ON destination = airport_code"
)

ROUTES_WITH_PLACES = """
SELECT origin, destination,
       (SELECT min(city) FROM airports WHERE airport_code = origin) AS origin_city,
       (SELECT min(city) FROM airports WHERE airport_code = destination) AS destination_city,
       n_flights
FROM (SELECT origin, destination, count(*) AS n_flights FROM flights GROUP BY ALL)
"""

AIRPORT_DEPARTURE_COUNTS = """
SELECT airport_code, city, state_code,
       (SELECT count(*) FROM flights WHERE origin = airport_code) AS n_departures,
       (SELECT avg(delay) FROM flights WHERE origin = airport_code) AS avg_delay
FROM airports
"""

STATE_DELAY_SCORECARD = """
SELECT state_code, try_cast(date_code[1:2] AS INT) AS month_no, count(*) AS n_flights,
       avg((delay <= 10)::INT) AS on_time_share, count(*) FILTER (delay >= 120) AS n_long, avg(delay) AS avg_delay
FROM flights JOIN (SELECT DISTINCT airport_code, state_code FROM airports) ON origin = airport_code
WHERE state_code IS NOT NULL AND delay IS NOT NULL AND regexp_matches(date_code, '^(0[1-9]|1[0-2])')
GROUP BY ALL
"""


def _shortest_paths_sql(sources: str, edges_sql: str) -> str:
    """Build a recursive ``paths`` CTE that relaxes edges until no (source, airport) distance improves."""
    return f"""
    WITH RECURSIVE legs AS ({edges_sql}), paths (source, airport, length) USING KEY (source, airport) AS (
        SELECT code, code, 0::BIGINT FROM unnest({sources}) sources (code)
        UNION ALL
        SELECT p.source, l.destination, min(p.length + l.weight)
        FROM paths p JOIN legs l ON l.origin = p.airport
        LEFT JOIN recurring.paths known ON known.source = p.source AND known.airport = l.destination
        WHERE known.length IS NULL OR p.length + l.weight < known.length
        GROUP BY p.source, l.destination
    )
    """


AIRPORT_FEWEST_LEGS = (
    _shortest_paths_sql(
        "['SEA']",
        "SELECT DISTINCT origin, destination, 1 AS weight FROM flights WHERE origin <> destination",
    )
    + "SELECT airport, length::INT AS n_legs FROM paths"
)

AIRPORT_SHORTEST_MILES = (
    _shortest_paths_sql(
        _HUBS,
        """SELECT origin, destination, min(distance) AS weight FROM flights
           WHERE origin <> destination AND distance > 0 GROUP BY ALL""",
    )
    + "SELECT source AS hub, airport, length AS miles FROM paths"
)

AIRPORT_IMPORTANCE = """
WITH RECURSIVE legs AS (
    SELECT origin, destination, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM flights WHERE origin <> destination GROUP BY origin, destination
), nodes AS (
    SELECT airport, airport NOT IN (SELECT origin FROM legs) AS is_dead_end, count(*) OVER () AS n
    FROM (SELECT origin AS airport FROM legs UNION SELECT destination FROM legs)
), scores (step, airport, score) AS (
    SELECT 0, airport, 1 / n FROM nodes
    UNION ALL
    SELECT s.step + 1, airport,
           0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(if(is_dead_end, s.score, 0)) OVER () / n)
    FROM scores s JOIN nodes USING (airport)
    LEFT JOIN (
        SELECT destination AS airport, sum(score * share) AS received
        FROM scores JOIN legs ON origin = scores.airport GROUP BY destination
    ) USING (airport)
    WHERE s.step < 20
)
SELECT airport, score FROM scores WHERE step = 20
"""
