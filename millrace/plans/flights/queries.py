"""Entry points that run the flight reports and jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.sets import union_with_source
from millrace.plans.flights import airports, delays, jobs, listings, model, network
from millrace.plans.flights.terms import NEW_YEAR_MORNING_FILTER
from millrace.sources.catalog import create_scratch_database
from millrace.sources.datasets import load


def flights_long_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights over 1000 miles, longest first."""
    return listings.filter_long_distance(load(spark, data_dir, "flights"))


def flights_worst_sfo_ord(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest delays over two hours from SFO to ORD."""
    return listings.get_top_delays_on_route(
        load(spark, data_dir, "flights"), "SFO", "ORD"
    )


def origin_worst_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with the three longest delays at each origin."""
    return listings.get_top_delays_by_origin(load(spark, data_dir, "flights"))


def flights_union_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights plus duplicates of the late New Year morning flights from SEA to SFO."""
    return listings.union_filtered_flights(
        load(spark, data_dir, "flights"), NEW_YEAR_MORNING_FILTER
    )


def flight_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the late New Year morning flights from SEA to SFO as on time or delayed."""
    return listings.label_flight_status(
        load(spark, data_dir, "flights"), NEW_YEAR_MORNING_FILTER
    )


def cube_batch_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube each flight's delay with a pandas UDF."""
    return listings.compute_cubed_delays(load(spark, data_dir, "flights"))


def flight_origin_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union SFO departures from a global temp view with JFK departures from a session-scoped temp view."""
    flights = load(spark, data_dir, "flights")
    with (
        jobs.origin_view(flights, "SFO", application_wide=True) as sfo_flights,
        jobs.origin_view(flights, "JFK") as jfk_flights,
    ):
        return union_with_source(
            {"global": sfo_flights, "session": jfk_flights}, "view_scope"
        )


def route_delay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of total delay per route from the hubs."""
    database = create_scratch_database(spark, "flights")
    return jobs.save_route_totals(
        load(spark, data_dir, "flights"), f"{database}.route_delays"
    )


def flight_monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean and max delay from SEA to each destination into January and February columns."""
    return delays.pivot_delays_by_month(
        load(spark, data_dir, "flights"), "SEA", {1: "jan", 2: "feb"}
    )


def origin_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's daily mean delay and seven-day moving average."""
    return delays.compute_daily_trend(load(spark, data_dir, "flights"))


def flight_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per minute of delay from -60 to 360."""
    return delays.compute_delay_histogram(load(spark, data_dir, "flights"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile delay for each origin."""
    return delays.compute_delay_percentiles(load(spark, data_dir, "flights"))


def squares_reuse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the squared delays persisted in memory, on disk and as a cached view."""
    return delays.summarize_squares_by_storage(load(spark, data_dir, "flights"))


def flights_with_origin_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the origin city and state to flights, dropping those with an unmatched origin."""
    return airports.with_origin_airport(
        load(spark, data_dir, "flights"), load(spark, data_dir, "airports")
    )


def flights_unlisted_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose destination has no match in the airport lookup table."""
    return airports.filter_unmatched_destinations(
        load(spark, data_dir, "flights"), load(spark, data_dir, "airports")
    )


def routes_with_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route with its origin and destination cities."""
    return airports.get_routes_with_cities(
        load(spark, data_dir, "flights"), load(spark, data_dir, "airports")
    )


def airport_departure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure count and mean delay for each airport row."""
    return airports.count_departures(
        load(spark, data_dir, "flights"), load(spark, data_dir, "airports")
    )


def state_delay_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time departure metrics by state and month."""
    return airports.build_state_scorecard(
        load(spark, data_dir, "flights"), load(spark, data_dir, "airports")
    )


def airport_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of hops from SEA to every reachable airport."""
    return network.compute_min_hops(load(spark, data_dir, "flights"), "SEA")


def airport_shortest_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each hub to every reachable airport."""
    return network.compute_shortest_distances(load(spark, data_dir, "flights"))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank, weighted by flight count."""
    return network.compute_airport_pagerank(load(spark, data_dir, "flights"))


def flight_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay probability for flights after the 21st of each month, training on the earlier ones."""
    return model.predict_delays(load(spark, data_dir, "flights"))
