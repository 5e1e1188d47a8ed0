"""Graph algorithms on the flight network, with airports as vertices and routes as directed edges.

Flights are aggregated into edges in one pass, so the iterations only process the edge list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from millrace.operators.graph import page_rank, shortest_paths
from millrace.plans.flights.terms import HUBS, ROUTE_COLUMNS
from millrace.sources.inline import create_dataframe


def _build_edges(flights: DataFrame, weight: Column) -> DataFrame:
    without_self_loops = flights.filter(col("origin") != col("destination"))
    return (
        without_self_loops.groupBy(*ROUTE_COLUMNS)
        .agg(weight)
        .toDF("src", "dst", "weight")
    )


def _build_airport_vertices(flights: DataFrame, codes: Sequence[str]) -> DataFrame:
    return create_dataframe(
        flights.sparkSession, [(code,) for code in codes], "airport STRING"
    )


def compute_min_hops(flights: DataFrame, origin: str) -> DataFrame:
    """Compute the minimum number of hops from ``origin`` to every reachable airport."""
    paths = shortest_paths(
        _build_edges(flights, lit(1)), _build_airport_vertices(flights, [origin])
    )
    return paths.select(
        col("node").alias("airport"), col("length").cast("int").alias("n_legs")
    )


def compute_shortest_distances(
    flights: DataFrame, hubs: Sequence[str] = HUBS
) -> DataFrame:
    """Compute shortest-path miles from each hub to every reachable airport, using each route's minimum distance."""
    edges = _build_edges(flights.filter(col("distance") > 0), F.min("distance"))
    return shortest_paths(edges, _build_airport_vertices(flights, hubs)).toDF(
        "hub", "airport", "miles"
    )


def compute_airport_pagerank(flights: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each airport's PageRank, with edges weighted by flight count."""
    return page_rank(_build_edges(flights, count("*")), iterations).toDF(
        "airport", "score"
    )
