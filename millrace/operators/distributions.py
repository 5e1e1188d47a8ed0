"""Histograms and percentiles of integer columns, computed from value counts without sorting the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, struct, when

from millrace.functions.numbers import clamp

MAX_HISTOGRAM_BINS = 100_000

_BLOCK_BITS = 16


def integer_histogram(df: DataFrame, value_col: str, low: int, high: int) -> DataFrame:
    """Count rows for each integer in [``low``, ``high``], returning bin, n_rows and the cumulative n_up_to.

    Out-of-range values are clamped and nulls are ignored. The running total is computed in a single
    task, but only over the bins, whose number is bounded.
    """
    if not 0 <= high - low < MAX_HISTOGRAM_BINS:
        raise ValueError(f"a histogram has between 1 and {MAX_HISTOGRAM_BINS} bins")
    binned = df.filter(col(value_col).isNotNull()).select(
        clamp(col(value_col), low, high).cast("bigint").alias("bin"),
        lit(1).alias("n_rows"),
    )
    empty_bins = (
        df.sparkSession.range(low, high + 1, numPartitions=1)
        .toDF("bin")
        .withColumn("n_rows", lit(0))
    )
    bins = (
        binned.unionByName(empty_bins)
        .groupBy("bin")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return bins.withColumn("n_up_to", F.sum("n_rows").over(Window.orderBy("bin")))


def integer_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return each group's non-null count and its nearest-rank percentiles as ``p<percent>`` columns.

    The result is exact. For low-cardinality values it is also cheaper than a sketch, for which Spark falls
    back to sort-based aggregation once a task sees more than a few groups. Counts are accumulated across
    and within blocks of 65,536 values, so for 32-bit integers no window partition exceeds that many rows.
    """
    # Structs are never null, so the join preserves null groups and both sides share one scan.
    group = struct(*keys)
    block = struct(shiftright("_value", _BLOCK_BITS))
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("_value"))
        .agg(count("*").alias("_n"))
        .select(group.alias("_group"), block.alias("_block"), "_value", "_n")
    )
    group_window = Window.partitionBy("_group")
    block_window = Window.partitionBy("_group", "_block")
    block_offsets = (
        value_counts.groupBy("_group", "_block")
        .agg(F.sum("_n").alias("_n"))
        .withColumn(
            "_n_before", F.sum("_n").over(group_window.orderBy("_block")) - col("_n")
        )
        .withColumn(count_as, F.sum("_n").over(group_window))
        .drop("_n")
    )
    ranked = value_counts.join(block_offsets, ["_group", "_block"]).withColumn(
        "_n_up_to", col("_n_before") + F.sum("_n").over(block_window.orderBy("_value"))
    )
    conditions = {
        f"p{percent}": col("_n_up_to") * 100 >= col(count_as) * percent
        for percent in percentiles
    }
    agg_exprs = (
        F.min(when(condition, col("_value"))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        ranked.groupBy("_group", count_as)
        .agg(*agg_exprs)
        .select("_group.*", count_as, *conditions)
    )
