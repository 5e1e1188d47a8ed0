"""Partition a corpus into shards balanced by byte size, in reproducible random order, with a single shuffle.

A shard may be far too large for one task, so the same histogram passes also split it into partitions. Exact
row counts below each splitter let every partition number its rows independently.
"""

from __future__ import annotations

import math
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, octet_length, row_number, xxhash64

from millrace.llm.columns import long_array, get_shuffle_partitions
from millrace.llm.splitters import KeyHistogram, range_partition_id
from millrace.operators.columns import unique_column_name
from millrace.scratch import scratch_scope

TOLERANCE = 0.002
PART_BYTES = 512 << 20

_ID_BITS = 22
_PART_TOLERANCE = 0.25


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for the terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def shuffled_sort_key(seed: int = 0) -> Column:
    """Return a pseudo-random sort key that keeps identical texts adjacent and breaks ties by ``doc_id`` hash."""
    id_mask = (1 << _ID_BITS) - 1
    text_hash, id_hash = (xxhash64(lit(seed), name) for name in ("text", "doc_id"))
    return text_hash.bitwiseAND(~id_mask).bitwiseOR(id_hash.bitwiseAND(id_mask))


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    order: Column | None = None,
    tolerance: float = TOLERANCE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Repartition and sort all rows, adding a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shards are ranges of ``order``, a deterministic 64-bit integer that defaults to ``shuffled_sort_key()``;
    null is treated as 0. Each boundary deviates from an even split by at most ``tolerance`` of a shard's bytes,
    or by half the largest row. Identical texts share a shard unless their group is too large for that bound.

    Rows with the same ``order``, such as duplicates, get distinct slots but are never split across shards. Small
    inputs may leave some shards empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    order = (
        shuffled_sort_key() if order is None else coalesce(order.cast("bigint"), lit(0))
    )
    with scratch_scope():
        histogram = KeyHistogram(documents, order, stored_size())
        n_partitions = max(
            get_shuffle_partitions(documents.sparkSession),
            histogram.total_bytes / part_bytes,
        )
        partition_targets = histogram.equal_ranges(
            n_shards * (partitions_per_shard := math.ceil(n_partitions / n_shards)),
            _PART_TOLERANCE,
        )
        del partition_targets[partitions_per_shard - 1 :: partitions_per_shard]
        all_splitters = histogram.splitters(
            histogram.equal_ranges(n_shards, tolerance) + partition_targets
        )
    splitters = histogram.separating(all_splitters)

    shard_starts = [
        0,
        *sorted(splitter.rows_below for splitter in all_splitters[: n_shards - 1]),
    ]
    partition_starts = [0, *(splitter.rows_below for splitter in splitters)]
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in partition_starts]
    slot_offsets = [
        start - shard_starts[shard] for start, shard in zip(partition_starts, shard_ids)
    ]

    key_col = unique_column_name(documents, "key")
    partition_col = unique_column_name(documents, "part")
    df = documents.withColumn(key_col, order).withColumn(
        partition_col, range_partition_id(col(key_col), splitters)
    )
    df = df.repartitionById(len(partition_starts), partition_col)
    slot = (
        long_array(slot_offsets)[col(partition_col)]
        + row_number().over(Window.partitionBy(partition_col).orderBy(key_col))
        - 1
    )
    return df.withColumns(
        {"shard": long_array(shard_ids)[col(partition_col)].cast("int"), "slot": slot}
    ).drop(key_col, partition_col)


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, then read it back.

    ``output_dir`` must not exist yet. Reading a shard's files in name order yields its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
