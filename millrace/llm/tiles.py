"""Cogroup two DataFrames by key, salting skewed keys to bound the group size per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from millrace.operators.joins import join_on
from millrace.scratch import materialize


def cogroup_in_tiles(
    left: DataFrame, right: DataFrame, key: str, max_weight: int
) -> PandasCogroupedOps:
    """Cogroup by ``key``, ``left_slice`` and ``right_slice``, so each matching row pair is in exactly one tile.

    Both DataFrames must have ``id`` and ``weight`` columns. If a key's total weight on one side exceeds
    ``max_weight``, its rows are hash-partitioned by id into slices of roughly that weight, and the other
    side's rows are replicated to each slice.
    """
    sides = {"left": left, "right": right}
    weights = left.select(key, col("weight").alias("left")).unionByName(
        right.select(key, col("weight").alias("right")), allowMissingColumns=True
    )
    slice_counts = [
        greatest(ceil(F.sum(name) / max_weight), lit(1)).alias(f"{name}_slices")
        for name in sides
    ]
    skewed_keys = materialize(
        weights.groupBy(key).agg(*slice_counts).where("left_slices * right_slices > 1"),
        "heavy",
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        n_slices, n_other_slices = (
            coalesce(f"{name}_slices", lit(1)) for name in (side, other_side)
        )
        df = join_on(sides[side], skewed_keys, [key], "left", "small")
        df = df.withColumn(f"{side}_slice", pmod(xxhash64("id"), n_slices))
        df = df.withColumn(
            f"{other_side}_slice", explode(sequence(lit(0), n_other_slices - 1))
        )
        df = df.drop("left_slices", "right_slices", "weight")
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return df.toDF(*df.columns)

    tile_keys = key, "left_slice", "right_slice"
    return (
        assign_tiles("left", "right")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles("right", "left").groupBy(*tile_keys))
    )
