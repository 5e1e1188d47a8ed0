"""Single-pass approximate aggregations whose memory use is independent of the row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

_MERGE_GROUPS = 256


def estimate_distinct(value: Column, precision_bits: int = 14) -> Column:
    """Return an aggregate expression that estimates the distinct non-null count with HyperLogLog.

    The standard error is 1.04 / sqrt(2 ** precision_bits), 0.8% by default. Values are hashed first
    to support any data type and to count empty strings, which the sketch would otherwise skip.
    """
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision_bits)
    return hll_sketch_estimate(sketch)


def approx_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return value, approx_rows and total_rows for values in more than ``min_share`` of non-null rows.

    The count error is less than a quarter of ``min_share`` times the total, so no value above that
    share is missed and none below half of it is reported. Each task builds one sketch; the sketches
    are merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = math.ceil(12 / min_share)
    threshold = 0.75 * min_share
    merged_df = (
        df.select(value.alias("value"))
        .filter(col("value").isNotNull())
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n_rows"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("n_rows").alias("total_rows"),
        )
    )
    candidates = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates_df = merged_df.select(
        inline(candidates).alias("value", "approx_rows"), "total_rows"
    )
    return estimates_df.filter(col("approx_rows") > threshold * col("total_rows"))
