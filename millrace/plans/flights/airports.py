"""Joins between flights and the airport lookup table, which may contain duplicate airport codes.

Summary queries aggregate flights before the join to avoid skew on hub airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from millrace.functions.conditions import all_not_null
from millrace.functions.dates import packed_month
from millrace.operators.joins import SideSize, join_on
from millrace.plans.flights.terms import LONG_DELAY_MINUTES, ROUTE_COLUMNS, is_delayed
from millrace.sources.files import read_csv_infer_schema

NAME_COLUMNS = ("airport_code", "city", "state_code", "country")


def read_airports_tsv(spark: SparkSession, csv_path: str, **csv_options) -> DataFrame:
    """Read an airports TSV with a header, keeping name columns as strings and inferring the other types."""
    return read_csv_infer_schema(
        spark, csv_path, keep_as_text=NAME_COLUMNS, sep="\t", **csv_options
    )


def with_origin_airport(
    flights: DataFrame, airports: DataFrame, airports_size: SideSize = "small"
) -> DataFrame:
    """Add the origin city and state with an inner join. Duplicate airport codes produce one row per match."""
    origin_lookup = airports.select(
        col("airport_code").alias("origin"),
        col("city").alias("origin_city"),
        col("state_code").alias("origin_state"),
    )
    joined = join_on(flights, origin_lookup, ["origin"], right_size=airports_size)
    return joined.select(*flights.columns, "origin_city", "origin_state")


def filter_unmatched_destinations(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return flights whose destination is null or has no match in ``airports``."""
    codes = airports.select(col("airport_code").alias("destination")).distinct()
    return join_on(
        flights, codes, ["destination"], "left_anti", right_size="small"
    ).select(*flights.columns)


def get_routes_with_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each route's flight count and its origin and destination cities (null if unmatched).

    If an airport code maps to several cities, the first in code point order is used.
    """
    cities = airports.groupBy("airport_code").agg(F.min("city"))
    routes = flights.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("n_flights"))
    for join_key in ROUTE_COLUMNS:
        routes = routes.join(
            cities.toDF(join_key, f"{join_key}_city"), join_key, "left"
        )
    return routes.select(*ROUTE_COLUMNS, "origin_city", "destination_city", "n_flights")


def count_departures(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the departure count and mean delay for each airport row, including those with no departures."""
    departures = flights.groupBy(col("origin").alias("airport_code")).agg(
        count("*").alias("n_departures"), avg("delay").alias("avg_delay")
    )
    joined = departures.join(airports, "airport_code", "right").fillna(
        {"n_departures": 0}
    )
    return joined.select(
        "airport_code", "city", "state_code", "n_departures", "avg_delay"
    )


def build_state_scorecard(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute on-time metrics by state and month. A flight counts toward every state its origin maps to."""
    per_origin = (
        flights.withColumn("month_no", packed_month(col("date_code")))
        .filter(all_not_null("delay", "month_no"))
        .groupBy("origin", "month_no")
        .agg(
            count("*").alias("n_flights"),
            count_if(~is_delayed()).alias("n_on_time"),
            count_if(col("delay") >= LONG_DELAY_MINUTES).alias("n_long"),
            F.sum("delay").alias("total_delay"),
        )
    )
    states = (
        airports.select(col("airport_code").alias("origin"), "state_code")
        .dropna()
        .distinct()
    )
    n_flights = F.sum("n_flights")
    return (
        per_origin.join(states, "origin")
        .groupBy("state_code", "month_no")
        .agg(
            n_flights.alias("n_flights"),
            (F.sum("n_on_time") / n_flights).alias("on_time_share"),
            F.sum("n_long").alias("n_long"),
            (F.sum("total_delay") / n_flights).alias("avg_delay"),
        )
    )
