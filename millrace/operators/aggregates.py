"""Grouped aggregations. All use map-side partial aggregation before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from millrace.scratch import materialize

_GRID_CELLS_PER_TASK = 10_000_000


def mean_by(
    df: DataFrame, keys: Sequence[str], value_col: str, count_as: str, mean_as: str
) -> DataFrame:
    """Return the non-null count and mean per group, as partial aggregates that ``merge_means`` can combine."""
    return df.groupBy(*keys).agg(
        F.count(value_col).alias(count_as), avg(value_col).alias(mean_as)
    )


def merge_means(
    partials: DataFrame, keys: Sequence[str], count_col: str, mean_col: str
) -> DataFrame:
    """Merge partial aggregates from ``mean_by`` into an overall count and mean per group."""
    weighted_mean = try_divide(F.sum(col(count_col) * col(mean_col)), F.sum(count_col))
    return partials.groupBy(*keys).agg(
        F.sum(count_col).alias(count_col), weighted_mean.alias(mean_col)
    )


def pivot_by(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    labels: Mapping[object, str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Pivot to one row per group, with ``<label>_<metric>`` columns for each labelled value of ``pivot_col``.

    Explicit pivot values avoid a scan to discover them and bound the number of output columns. Groups
    with none of the listed values are still returned.
    """
    output_cols = [
        f"{label}_{metric}" for label in labels.values() for metric in metrics
    ]
    return (
        df.groupBy(*keys)
        .pivot(pivot_col, list(labels))
        .agg(*metrics.values())
        .toDF(*keys, *output_cols)
    )


def _collect_key_blocks(cells: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Hash the distinct non-null values of ``key`` into blocks, returning one array per ``block``."""
    block = pmod(xxhash64(key), n_blocks).alias("block")
    return cells.groupBy(block).agg(collect_set(key).alias(key))


def complete_grid(
    cells: DataFrame, row_key: str, column_key: str, block_size: int = 500
) -> DataFrame:
    """Expand a two-key aggregate to the Cartesian product of its distinct non-null key values.

    Added rows have null metrics, and rows with a null key are dropped. The values of each key are packed
    into blocks of about ``block_size``, and each pair of blocks forms a tile. Spark would size the stage
    from the few packed rows, so the tiles are explicitly repartitioned based on the output size.
    """
    cells = materialize(cells, "grid-cells")
    counts = cells.agg(count_distinct(row_key), count_distinct(column_key)).first()
    n_row_blocks, n_col_blocks = (
        max(1, math.ceil(count / block_size)) for count in counts
    )
    n_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(
        n_row_blocks * n_col_blocks,
        max(n_partitions, math.ceil(math.prod(counts) / _GRID_CELLS_PER_TASK)),
    )

    def replicate_to_tiles(
        key: str, n_blocks: int, first_tile: Column, n_tiles: int, step: int
    ) -> DataFrame:
        tiles = explode(
            sequence(first_tile, first_tile + (n_tiles - 1) * step, lit(step))
        )
        return (
            _collect_key_blocks(cells, key, n_blocks)
            .select(key, tiles.alias("tile"))
            .repartition(n_tasks, "tile")
        )

    row_blocks = replicate_to_tiles(
        row_key, n_row_blocks, col("block") * n_col_blocks, n_col_blocks, 1
    )
    col_blocks = replicate_to_tiles(
        column_key, n_col_blocks, col("block"), n_row_blocks, n_col_blocks
    )
    grid = row_blocks.join(col_blocks.hint("merge"), "tile").drop("tile")
    grid = grid.withColumn(row_key, explode(row_key)).withColumn(
        column_key, explode(column_key)
    )
    return grid.join(cells, [row_key, column_key], "left")
