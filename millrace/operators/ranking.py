"""Skew-resistant sorting and ranking for data dominated by one group or value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc_nulls_last,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from millrace.operators.joins import join_on
from millrace.scratch import materialize

_SALT_COLUMN = "_spread"
_POSITION_COLUMN = "_place"
_RANGE_COLUMN = "_range"
_IS_COPY_COLUMN = "_is_copy"


def salted_sort(df: DataFrame, *order: Column) -> DataFrame:
    """Sort ``df`` globally, with ties in arbitrary order.

    A plain sort sends all rows with equal sort keys to one task. Salting with the input partition id
    spreads them across tasks. The salt blocks predicate pushdown, so filter ``df`` first.
    """
    return (
        df.withColumn(_SALT_COLUMN, spark_partition_id())
        .orderBy(*order, _SALT_COLUMN)
        .drop(_SALT_COLUMN)
    )


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    next_as: str,
) -> DataFrame:
    """Add the next row's ``value_col`` within each key, like ``lead``. ``order_by`` must be unique within a key.

    A window partitioned by key would send all rows of a hot key to one task. Instead, the rows are range
    partitioned, which may split a key, and each partition gets a copy of the next partition's first row.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE_COLUMN, spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the rows to give both reads the same partitioning.
    partitioned = materialize(partitioned, "ranges")
    first_row = F.min(struct(*dict.fromkeys([*keys, *order_by, value_col])))
    boundary_rows = (
        partitioned.groupBy(_RANGE_COLUMN).agg(first_row.alias("row"))
        # This unpartitioned window processes only one row per range.
        .select(
            "row.*",
            lag(_RANGE_COLUMN).over(Window.orderBy(_RANGE_COLUMN)).alias(_RANGE_COLUMN),
            lit(True).alias(_IS_COPY_COLUMN),
        )
    )
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            next_as,
            lead(value_col).over(
                Window.partitionBy(*keys, _RANGE_COLUMN).orderBy(*order_by)
            ),
        )
        .filter(col(_IS_COPY_COLUMN).isNull())
        .drop(_RANGE_COLUMN, _IS_COPY_COLUMN)
    )


def _require_partition_columns(partition_by: Sequence[str]) -> None:
    if not partition_by:
        raise ValueError(
            "a ranking needs a grouping column, or a single task would sort every row"
        )


def top_ranks(
    df: DataFrame, partition_by: Sequence[str], score: str, n: int, rank_as: str
) -> DataFrame:
    """Return the rows with the top ``n`` distinct scores in each group, along with their dense rank.

    Null scores rank last. Each task prunes rows outside its local top ``n`` before the shuffle, but a
    group's remaining rows all go to one task. Use ``top_ranks_of_rows`` if many rows may tie.
    """
    _require_partition_columns(partition_by)
    rank = dense_rank().over(
        Window.partitionBy(*partition_by).orderBy(desc_nulls_last(score))
    )
    return df.withColumn(rank_as, rank).filter(col(rank_as) <= n)


def top_ranks_of_rows(
    df: DataFrame, partition_by: Sequence[str], score: str, n: int, rank_as: str
) -> DataFrame:
    """Compute ``top_ranks`` for a large table, scanning it twice but never sorting it.

    Only the distinct scores are ranked, and the ranks are then joined back to the rows. Rows stay in
    their input partitions no matter how many tie for the top rank.
    """
    _require_partition_columns(partition_by)
    # A struct key makes the join null-safe for both groups and scores.
    join_key = struct(*partition_by, score).alias(_POSITION_COLUMN)
    ranked = top_ranks(
        df.select(*partition_by, score).distinct(), partition_by, score, n, rank_as
    )
    top_scores = materialize(ranked.select(join_key, rank_as), "top-scores")
    return join_on(
        df.select("*", join_key), top_scores, [_POSITION_COLUMN], right_size="small"
    ).drop(_POSITION_COLUMN)
