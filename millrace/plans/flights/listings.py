"""Row-level flight reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, desc

from millrace.functions.conditions import Condition, all_not_null, first_matching_label
from millrace.functions.cubes import cube_batch
from millrace.functions.dates import parse_packed_time
from millrace.functions.user import make_pandas_udf
from millrace.operators.ranking import salted_sort, top_ranks_of_rows
from millrace.operators.sets import union_all
from millrace.plans.flights.terms import (
    LONG_DELAY_MINUTES,
    ROUTE_COLUMNS,
    delay_band,
    is_delayed,
)
from millrace.sources.catalog import create_temp_view


def with_flight_time(flights: DataFrame) -> DataFrame:
    """Replace ``date_code`` with a ``flight_time`` timestamp. The code has no year, so 1970 is used."""
    other_columns = [name for name in flights.columns if name != "date_code"]
    return flights.select(
        parse_packed_time(col("date_code")).alias("flight_time"), *other_columns
    )


def with_delay_band(flights: DataFrame) -> DataFrame:
    """Add a ``delay_band`` column and sort by origin, then by delay descending."""
    return salted_sort(flights, asc("origin"), desc("delay")).withColumn(
        "delay_band", delay_band(col("delay"))
    )


def filter_long_distance(
    flights: DataFrame, miles: int = 1000, condition: Condition = "true"
) -> DataFrame:
    """Return flights over ``miles``, longest first. Unlike a later filter, ``condition`` is pushed down to the scan."""
    filtered = flights.where(condition).where(col("distance") > miles)
    return salted_sort(filtered.select("distance", *ROUTE_COLUMNS), desc("distance"))


def long_distance_from_view(
    spark: SparkSession, view: str, miles: int = 1000, condition: str = "true"
) -> DataFrame:
    """Run the SQL equivalent of ``filter_long_distance`` against a view or table."""
    statement = "SELECT * FROM IDENTIFIER(:view) WHERE distance > :miles"
    filtered = spark.sql(statement, {"view": view, "miles": miles}).where(condition)
    return salted_sort(filtered.select("distance", *ROUTE_COLUMNS), desc("distance"))


def get_top_delays_on_route(
    flights: DataFrame, origin: str, destination: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` longest delays over two hours on a route, breaking ties by earliest flight time."""
    on_route = (col("origin") == origin) & (col("destination") == destination)
    return (
        with_flight_time(flights.where(on_route & (col("delay") > LONG_DELAY_MINUTES)))
        .select("flight_time", "delay", *ROUTE_COLUMNS)
        .orderBy(desc("delay"), asc_nulls_last("flight_time"))
        .limit(n)
    )


def get_top_delays_by_origin(flights: DataFrame, n: int = 3) -> DataFrame:
    """Return flights with one of the ``n`` longest delays at their origin, including ties."""
    valid_flights = flights.where(all_not_null("origin", "delay"))
    return top_ranks_of_rows(
        valid_flights, ["origin"], "delay", n, rank_as="delay_rank"
    )


def label_flight_status(flights: DataFrame, condition: Condition) -> DataFrame:
    """Filter flights by ``condition`` and replace ``delay`` with an 'on-time' or 'delayed' status."""
    status = first_matching_label({"on-time": ~is_delayed()}, otherwise="delayed")
    return flights.where(condition).withColumn("flight_status", status).drop("delay")


def union_filtered_flights(
    flights: DataFrame,
    condition: str,
    filtered_view: str = "flight_slice",
    combined_view: str = "flights_and_slice",
) -> DataFrame:
    """Append duplicates of flights matching a SQL ``condition``. Register the subset and the union as temp views."""
    filtered = create_temp_view(flights.where(condition), filtered_view)
    return create_temp_view(union_all([flights, filtered]), combined_view)


def compute_cubed_delays(flights: DataFrame) -> DataFrame:
    """Cube each flight's delay using ``cube_batch`` as a pandas UDF."""
    cube_udf = make_pandas_udf(cube_batch, "bigint")
    return flights.select("origin", "delay", cube_udf("delay").alias("delay_cubed"))
