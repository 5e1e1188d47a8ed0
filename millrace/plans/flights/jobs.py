"""Jobs that load the flights CSV into tables and views."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.operators.columns import parse_columns
from millrace.operators.sets import union_with_source
from millrace.plans.flights import delays, listings
from millrace.sources import catalog, filesystem
from millrace.sources.datasets import SCHEMAS
from millrace.sources.files import read_csv_with_schema
from millrace.sources.schemas import to_string_schema

SCHEMA = SCHEMAS["flights"]


def read_flights_csv(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Read flights with an explicit schema, applied by position. Inference would drop the dates' leading zeros."""
    return read_csv_with_schema(spark, path, SCHEMA, **csv_options)


def label_delay_bands(
    spark: SparkSession, csv_path: str, view: str = "timed_flights", **csv_options
) -> DataFrame:
    """Register flights with parsed timestamps as a temp view, and return them with their delay bands."""
    flights = listings.with_flight_time(
        read_flights_csv(spark, csv_path, **csv_options)
    )
    return listings.with_delay_band(catalog.create_temp_view(flights, view))


def load_managed_table(
    spark: SparkSession,
    csv_path: str,
    database: str,
    location: str | None = None,
    **csv_options,
) -> DataFrame:
    """Overwrite the managed table ``<database>.flights`` with the CSV data and return it.

    Creates the database if it does not exist, at ``location`` if one is given.
    """
    catalog.create_database(spark, database, location)
    return catalog.replace_table(
        read_flights_csv(spark, csv_path, **csv_options),
        f"{database}.flights",
        schema=SCHEMA,
    )


def register_external_tables(
    spark: SparkSession, csv_path: str, copy_path: str, database: str, **csv_options
) -> dict[str, DataFrame]:
    """Register ``flights_csv`` over the source files, and save a copy as ``flights_saved`` at a new path.

    Both tables are external, so dropping them keeps their files. They are returned under the keys 'csv' and 'saved'.
    """
    filesystem.require_absent(spark, copy_path)
    filesystem.require_disjoint_paths(spark, csv_path, copy_path)
    # Validate the header first: the external table reads by position and would not detect reordered columns.
    read_flights_csv(spark, csv_path, **csv_options)
    csv_table = f"{database}.flights_csv"
    saved_table = f"{database}.flights_saved"
    for name in (csv_table, saved_table):
        catalog.drop_external_table(spark, name)
    flights = catalog.create_external_table(
        spark, csv_table, csv_path, "csv", SCHEMA, **csv_options
    )
    return {
        "csv": flights,
        "saved": catalog.save_external_table(flights, saved_table, copy_path),
    }


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals by table and origin for reconciling copies of the flight data."""
    agg_exprs = [
        count("*").alias("n_flights"),
        F.sum("delay").alias("total_delay"),
        F.sum("distance").alias("total_distance"),
        F.min("date_code").alias("first_date_code"),
    ]
    return union_with_source(
        {kind: df.groupBy("origin").agg(*agg_exprs) for kind, df in tables.items()},
        "table_kind",
    )


def save_route_totals(flights: DataFrame, table: str) -> DataFrame:
    """Rebuild the managed table of total delay per route from the hubs, and return it."""
    return catalog.replace_table(delays.sum_delays_by_route(flights), table)


def rank_routes(
    spark: SparkSession, csv_path: str, table: str, **csv_options
) -> DataFrame:
    """Read flights as strings, rebuild the route totals table, and rank each hub's routes by total delay."""
    raw_df = read_csv_with_schema(
        spark, csv_path, to_string_schema(SCHEMA), **csv_options
    )
    flights = parse_columns(raw_df, "delay INT, distance INT")
    return delays.rank_routes_by_delay(save_route_totals(flights, table))


@contextmanager
def origin_view(
    flights: DataFrame, origin: str, application_wide: bool = False
) -> Iterator[DataFrame]:
    """Register departures from ``origin`` as the temp view ``flights_from_<origin>``, and drop it on exit."""
    name = f"flights_from_{origin.lower()}"
    try:
        yield catalog.create_temp_view(
            flights.filter(col("origin") == origin), name, application_wide
        )
    finally:
        catalog.drop_view(flights.sparkSession, name, application_wide)
