"""Equi-joins with size-checked broadcasts and salting of hot keys to mitigate skew."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    VariantType,
)

from millrace.operators.columns import unique_column_name
from millrace.operators.sketches import approx_frequent_values

log = logging.getLogger(__name__)

SideSize = Literal["small", "large", None]

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# These join types never return unmatched right rows, so the right side can safely be replicated.
_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SLOT_BYTES = 16
_MIN_HOT_KEY_SHARE = 0.0001


def _payload_bytes(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return octet_length(value)
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    ):
        return lit(0)
    return octet_length(value.cast("string"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed in-memory size of ``df`` in a single scan."""
    column_sizes = [
        F.sum(coalesce(_payload_bytes(field), lit(0)) + _SLOT_BYTES)
        for field in df.schema
    ]
    return sum(size or 0 for size in df.agg(*column_sizes).first())


@dataclass(frozen=True)
class HotKeys:
    """The hashes of skewed join keys and the number of salt buckets to split them into."""

    hashes: tuple[int, ...] = ()
    slices: int = 1


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with more rows than an average shuffle partition. Returns at most 20,000 keys."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = approx_frequent_values(
        df, xxhash64(*keys), max(1 / n_partitions, _MIN_HOT_KEY_SHARE)
    ).collect()
    if not frequent:
        return HotKeys()
    max_share = max(row.approx_rows / row.total_rows for row in frequent)
    log.info(
        "salting %d hot values of %s; the largest has %.1f%% of the rows",
        len(frequent),
        keys,
        100 * max_share,
    )
    return HotKeys(
        tuple(row.value for row in frequent), math.ceil(4 * max_share * n_partitions)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
    hint: str | None = None,
) -> DataFrame:
    """Join by salting hot keys on the left side and replicating their right rows to every salt bucket.

    The salt is derived from the input partition id. Unlike a row hash, it also spreads exact
    duplicates. Unlike a random salt, it is stable across task retries.
    """
    salt_col = unique_column_name(right, unique_column_name(left, "_salt"))
    if hot_keys.hashes:
        if left.select(*keys).dtypes != right.select(*keys).dtypes:
            raise TypeError(
                f"the keys {list(keys)} must have the same types on both sides"
            )
        n_buckets = when(
            xxhash64(*keys).isin(*hot_keys.hashes), hot_keys.slices
        ).otherwise(1)
        left = left.withColumn(salt_col, spark_partition_id() % n_buckets)
        right = right.withColumn(salt_col, explode(sequence(lit(0), n_buckets - 1)))
        keys = [*keys, salt_col]
    return left.join(right.hint(hint) if hint else right, list(keys), how).drop(
        salt_col
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_size: SideSize = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Equi-join on ``keys``. ``right_size`` selects the join strategy and does not affect the result.

    - ``"small"``: estimate the size of the right side and broadcast it if it fits in ``broadcast_limit``
      bytes, which avoids shuffling the left side. Otherwise treat it as large.
    - ``"large"``: use a sort-merge join, salting the hot keys of the left side.
    - ``None``: let Spark choose. This is the only option for right and full joins; pre-aggregate their skewed side.
    """
    if not keys:
        raise ValueError("a join needs at least one key")
    if right_size is None:
        return left.join(right, list(keys), how)
    if right_size not in ("small", "large") or how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(
            f"right_size must be 'small' or 'large', and the join one of {_LEFT_DRIVEN_JOIN_TYPES}"
        )
    if right_size == "small":
        if (size_bytes := estimate_size_bytes(right)) <= broadcast_limit:
            return left.join(broadcast(right), list(keys), how)
        log.warning(
            "the side marked small in the join on %s has %d bytes and is not broadcast",
            keys,
            size_bytes,
        )
    return salted_join(left, right, keys, how, find_hot_keys(left, keys), hint="merge")


def prepare_reusable_join(
    static_df: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> Callable[[DataFrame], DataFrame]:
    """Analyze ``static_df`` once and return a reusable function that inner-joins it to another DataFrame.

    ``static_df`` is broadcast if its estimated size fits in ``broadcast_limit``; otherwise its hot keys are salted.
    """
    if estimate_size_bytes(static_df) <= broadcast_limit:
        broadcast_df = broadcast(static_df)
        return lambda other: broadcast_df.join(other, list(keys))
    hot_keys = find_hot_keys(static_df, keys)
    return lambda other: salted_join(static_df, other, keys, "inner", hot_keys)


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, on: Sequence[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys, allowing AQE to split the skewed partitions of ``df``.

    Without the rebalance, Spark would reuse the aggregate's partitioning, which prevents skew join optimization.
    """
    return df.join(
        aggregated.hint("rebalance"), on if isinstance(on, Column) else list(on), how
    )
