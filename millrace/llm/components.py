"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014).

The number of rounds is logarithmic in component size. Neighbors are only ever aggregated to their
minimum, so high-degree nodes are pre-aggregated, and adaptive query execution splits their skewed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from millrace.operators.joins import join_aggregate
from millrace.scratch import RollingCheckpoint


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbor, if it has one."""
    joined_df = join_aggregate(
        edges, _min_neighbors(edges), col("low") == col("node"), "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the smallest of them."""
    joined_df = join_aggregate(edges, _min_neighbors(edges), col("high") == col("node"))
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges as two id columns, return each non-root ``node`` and its component's minimum id as ``least``."""
    id_columns = pairs.columns
    checkpoint = RollingCheckpoint("components")
    edges = pairs.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    ).filter("high > low")
    edges = checkpoint.advance(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.advance(_small_star(_large_star(edges)))
    return edges.toDF("node", "least")
