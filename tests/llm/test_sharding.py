"""Tests for histogram sort and shard assignment."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from millrace.llm import queries, sharding
from millrace.llm.splitters import KeyHistogram, SplitterTarget, range_partition_id
from millrace.sources.inline import create_dataframe
from tests.llm.support import make_corpus, prose
from tests.support import to_multiset, max_partition_size, get_physical_plan


def shard_sizes(rows) -> dict[int, int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in shards.values()
    )
    return {
        shard: sum(len((row.text or "").encode()) + 1 for row in group)
        for shard, group in shards.items()
    }


@pytest.mark.parametrize("spread", [40, 1 << 63])
def test_zero_tolerance_splitters_are_closest_to_targets(spark, spread):
    rng = random.Random(spread)
    rows = [(rng.randrange(-spread, spread), rng.randint(1, 50)) for _ in range(300)]
    rows += [(-spread, 1), (spread - 1, 1)]
    df = create_dataframe(spark, rows, "k bigint, n bigint")
    histogram = KeyHistogram(df, col("k"), col("n"))
    targets = [SplitterTarget(histogram.total_bytes * i / 11, 0) for i in range(1, 11)]
    splitters = histogram.splitters(targets)
    offsets = [sum(n for k, n in rows if k < key) for key, _ in rows]
    for target, splitter in zip(targets, splitters):
        sizes_below = [n for k, n in rows if k < splitter.key]
        assert (splitter.bytes_below, splitter.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        assert target.miss(splitter) == min(
            abs(n_bytes - target.bytes_below) for n_bytes in offsets
        )
    partition_ids_df = df.select("k", range_partition_id(col("k"), splitters))
    assert to_multiset(partition_ids_df) == to_multiset(
        (k, sum(splitter.key <= k for splitter in splitters)) for k, _ in rows
    )


def test_shards_are_balanced_and_duplicate_texts_are_colocated(
    spark, sample_dir, documents
):
    rows = (
        queries.balanced_shards(spark, sample_dir).join(documents, "doc_id").collect()
    )
    sizes = shard_sizes(rows)
    assert len(rows) == documents.count() and sorted(sizes) == list(range(8))
    assert all(
        abs(size - sum(sizes.values()) / 8) <= max(row.size for row in rows)
        for size in sizes.values()
    )
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_skewed_duplicate_group_is_split_in_one_shuffle(spark):
    corpus_df = make_corpus(spark, ((i, prose(max(i, 2_000), 8)) for i in range(4_000)))
    sharded_df = sharding.assign_shards(corpus_df, 4, part_bytes=5_000)
    sizes = shard_sizes(sharded_df.collect())
    assert max(sizes.values()) <= 1.004 * sum(sizes.values()) / 4
    assert max_partition_size(sharded_df) < 200
    assert (
        get_physical_plan(sharding.assign_shards(corpus_df, 4)).count(") Exchange") == 1
    )
    assert to_multiset(
        sharding.assign_shards(corpus_df.repartition(3), 4).drop("slot")
    ) == to_multiset(sharded_df.drop("slot"))


def test_shard_files_preserve_custom_sort_order(spark, tmp_path):
    corpus_df = make_corpus(spark, ((i, prose(i, 5)) for i in range(500))).repartition(
        4
    )
    sharding.write_shards(
        sharding.assign_shards(corpus_df, 3, order=col("doc_id")),
        str(tmp_path / "shards"),
    )
    files = sorted(Path(tmp_path).glob("shards/shard=*/*.parquet"))
    assert [
        i for file in files for i in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == list(range(500))


def test_edge_case_rows_and_empty_table(odd, empty, tmp_path):
    sharded_df = sharding.assign_shards(odd.withColumn("slot", lit("replaced")), 8)
    assert set(shard_sizes(sharded_df.collect())) <= set(range(8))
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(odd)
    assert (
        sharding.write_shards(
            sharding.assign_shards(empty, 8), str(tmp_path / "none")
        ).collect()
        == []
    )
