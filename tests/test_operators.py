"""Tests for correctness and skew handling in joins, ranking, aggregates, sketches and caching."""

from __future__ import annotations

import math

import pytest
from pyspark import StorageLevel
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lead,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from millrace.operators import aggregates, distributions, joins, ranking, sketches
from millrace.operators.changes import get_latest_per_key
from millrace.operators.columns import add_missing_columns, parse_columns
from millrace.operators.quality import load_with_quarantine, profile_columns
from millrace.operators.reuse import cached_view, reused
from millrace.operators.sets import union_all
from millrace.sources.inline import create_dataframe
from millrace.sources.schemas import SchemaMismatchError
from tests.support import to_multiset, max_partition_size, get_physical_plan, settings

N_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows are exact duplicates with key 0 and a few keys are null."""
    is_duplicate = col("id") % 2 == 0
    key = when(is_duplicate, 0).when(col("id") % 101 != 0, col("id") % 500)
    value = when(is_duplicate, 99).otherwise(col("id") % 7)
    return spark.range(N_ROWS, numPartitions=16).select(
        key.alias("key"), value.alias("n")
    )


@pytest.fixture
def lookup(spark):
    return create_dataframe(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")],
        "key BIGINT, label STRING",
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE coalescing so a test's small shuffle partitions are not merged into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("matches_hot_key", [True, False])
def test_size_hints_change_join_strategy_but_not_results(
    skewed, lookup, how, matches_hot_key
):
    right_df = lookup if matches_hot_key else lookup.filter("label > 'b'")
    broadcast_join_df = joins.join_on(
        skewed, right_df, ["key"], how, right_size="small"
    )
    sort_merge_join_df = joins.join_on(
        skewed, right_df, ["key"], how, right_size="large"
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "SortMergeJoin" in get_physical_plan(sort_merge_join_df)
    assert (
        to_multiset(broadcast_join_df)
        == to_multiset(sort_merge_join_df)
        == to_multiset(skewed.join(right_df, "key", how))
    )


def test_broadcast_limit_overrides_small_size_hint(skewed, lookup):
    oversized_df = lookup.withColumn("label", repeat("label", 1000))
    assert "Broadcast" not in get_physical_plan(
        joins.join_on(
            skewed, oversized_df, ["key"], right_size="small", broadcast_limit=4000
        )
    )


def test_salting_distributes_duplicates_across_partitions(
    skewed, lookup, fixed_partitions
):
    right_df = lookup.filter("label <> 'b'")
    assert (
        max_partition_size(skewed.join(right_df.hint("merge"), "key", "left"))
        >= N_ROWS / 2
    )
    assert (
        max_partition_size(
            joins.join_on(skewed, right_df, ["key"], "left", right_size="large")
        )
        < N_ROWS / 3
    )


def test_join_rejects_invalid_arguments(skewed, lookup):
    with pytest.raises(ValueError, match="at least one key"):
        joins.join_on(skewed, lookup, [])
    with pytest.raises(ValueError, match="right_size"):
        joins.join_on(skewed, lookup, ["key"], "full", right_size="large")
    with pytest.raises(TypeError, match="same types"):
        joins.join_on(
            skewed,
            lookup.withColumn("key", col("key").cast("int")),
            ["key"],
            right_size="large",
        )


@pytest.mark.parametrize(
    "how, unmatched", [("right", {"d", "e"}), ("full", {"d", "e"}), ("left", set())]
)
def test_outer_joins_keep_unmatched_rows(skewed, lookup, how, unmatched):
    assert {
        row.label
        for row in joins.join_on(skewed, lookup, ["key"], how)
        .filter("n IS NULL")
        .collect()
    } == unmatched


def test_salted_sort_splits_equal_values_across_partitions(skewed, fixed_partitions):
    sorted_df = ranking.salted_sort(skewed, desc("n"))
    assert [row.n for row in sorted_df.collect()] == sorted(
        (row.n for row in skewed.collect()), reverse=True
    )
    assert max_partition_size(sorted_df) < N_ROWS / 4


@pytest.mark.parametrize("top", [ranking.top_ranks, ranking.top_ranks_of_rows])
def test_ranks_are_dense_and_keep_ties_and_nulls(spark, top):
    rows = [
        ("a", 9),
        ("a", 9),
        ("a", 5),
        ("a", 1),
        ("a", None),
        (None, 3),
        (None, None),
    ]
    ranked_df = top(
        create_dataframe(spark, rows, "g STRING, n INT"), ["g"], "n", 2, "rank"
    )
    assert to_multiset(ranked_df) == to_multiset(
        [("a", 9, 1), ("a", 9, 1), ("a", 5, 2), (None, 3, 1), (None, None, 2)]
    )
    with pytest.raises(ValueError, match="grouping column"):
        top(spark.range(1), [], "id", 2, "rank")


def test_tied_top_ranked_rows_stay_in_input_partitions(skewed):
    ranked_df = ranking.top_ranks_of_rows(skewed, ["key"], "n", 2, "rank")
    assert to_multiset(ranked_df) == to_multiset(
        ranking.top_ranks(skewed, ["key"], "n", 2, "rank")
    )
    assert max_partition_size(ranked_df) <= N_ROWS / 16


@pytest.mark.parametrize("n_rows", [0, 3, N_ROWS])
def test_with_next_value_matches_lead_and_splits_hot_key(
    spark, fixed_partitions, n_rows
):
    row_id = col("id")
    key = when(row_id % 2 == 0, 7).when(row_id % 9 != 0, row_id % 50)
    df = spark.range(n_rows).select(
        "id", key.alias("key"), nullif(row_id % 5, lit(0)).alias("value")
    )
    result_df = ranking.with_next_value(df, ["key"], ["id"], "value", "next")
    assert to_multiset(result_df) == to_multiset(
        df.withColumn(
            "next", lead("value").over(Window.partitionBy("key").orderBy("id"))
        )
    )
    if n_rows == N_ROWS:
        assert max_partition_size(result_df.filter("key = 7")) < N_ROWS / 3


def test_partial_means_merge_into_overall_mean(spark):
    rows = [(1, "a", 20), (2, "a", 25), (2, "a", 30), (3, "a", None), (1, None, None)]
    df = create_dataframe(spark, rows, ["part", "g", "n"])
    partial_means_df = aggregates.mean_by(df, ["part", "g"], "n", "count", "mean")
    assert to_multiset(
        aggregates.merge_means(partial_means_df, ["g"], "count", "mean")
    ) == to_multiset([("a", 3, 25.0), (None, 0, None)])


def test_pivot_keeps_groups_without_matching_pivot_values(spark):
    rows = [("a", 1, 4), ("a", 1, 6), ("a", 2, 1), ("b", 3, 9), (None, None, 9)]
    df = create_dataframe(spark, rows, ["g", "month", "n"])
    pivoted_df = aggregates.pivot_by(
        df, ["g"], "month", {2: "feb", 1: "jan"}, {"sum": F.sum("n"), "max": F.max("n")}
    )
    assert pivoted_df.columns == ["g", "feb_sum", "feb_max", "jan_sum", "jan_max"]
    assert to_multiset(pivoted_df) == to_multiset(
        [("a", 1, 1, 10, 6), ("b", *[None] * 4), (None,) * 5]
    )


def test_histogram_includes_empty_bins_and_limits_bin_count(spark):
    df = create_dataframe(spark, [(-9,), (1,), (1,), (50,), (None,)], "n INT")
    assert to_multiset(distributions.integer_histogram(df, "n", 0, 3)) == to_multiset(
        [(0, 1, 1), (1, 2, 3), (2, 0, 3), (3, 1, 4)]
    )
    with pytest.raises(ValueError, match="bins"):
        distributions.integer_histogram(df, "n", 0, 10**9)


def test_percentiles_are_exact_across_blocks_and_use_one_scan(spark, tmp_path):
    groups = {
        "wide": [n**3 for n in range(-1000, 1000, 7)] + [-(2**31), 2**31 - 1],
        "tied": [4] * 27 + [65_535, 65_536, 65_537],
        None: [-1],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("void", None)]
    create_dataframe(spark, rows, "g STRING, n INT").write.parquet(
        str(tmp_path / "values")
    )
    df = spark.read.parquet(str(tmp_path / "values"))
    percentiles = [1, 50, 90, 95, 100]
    result_df = distributions.integer_percentiles(df, ["g"], "n", percentiles, "count")
    assert to_multiset(result_df) == to_multiset(
        (
            group,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles
            ),
        )
        for group, values in groups.items()
    )
    assert "ReusedExchange" in get_physical_plan(result_df)


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_grid_is_complete_for_any_block_size(spark, block_size):
    cells_df = create_dataframe(
        spark,
        [*((n, n, 1) for n in range(9)), (9, None, 1), (None, 10, 1)],
        "x INT, y INT, n INT",
    )
    expected = [
        (x, y, 1 if x == y else None) for x in range(10) for y in (*range(9), 10)
    ]
    assert to_multiset(
        aggregates.complete_grid(cells_df, "x", "y", block_size)
    ) == to_multiset(expected)


def test_get_latest_per_key_preserves_entire_row(spark):
    rows = [("x", 1, 1), (None, 1, 2), ("y", 1, None), ("z", None, None)]
    df = create_dataframe(spark, rows, "text STRING, key INT, at INT")
    assert to_multiset(
        get_latest_per_key(df, ["key"], ["at"], count_as="n")
    ) == to_multiset([(None, 1, 2, 3), ("z", None, None, 1)])


def test_finds_frequent_values_in_high_cardinality_data(spark, fixed_partitions):
    n_rows, min_support = 400_000, 0.01
    row_id = col("id")
    value = (
        when(row_id % 3 == 0, -1)
        .when(row_id < 6003, -2)
        .when(row_id % 200 == 1, -3)
        .otherwise(row_id)
    )
    frequent_values = sketches.approx_frequent_values(
        spark.range(n_rows, numPartitions=5), value, min_support
    ).collect()
    expected = pytest.approx({-1: n_rows / 3, -2: 4002}, abs=n_rows * min_support / 4)
    assert {row.value: row.approx_rows for row in frequent_values} == expected


def test_distinct_estimate_counts_empty_string_but_not_null(spark):
    small_df = create_dataframe(spark, [("",), ("a",), ("a",), (None,)], "text STRING")
    assert small_df.agg(sketches.estimate_distinct(col("text"))).first() == (2,)
    large_df = spark.range(300_000)
    assert large_df.agg(sketches.estimate_distinct(col("id"))).first()[
        0
    ] == pytest.approx(300_000, rel=0.03)


def test_union_matches_columns_by_name_and_rejects_type_mismatch(spark):
    df = create_dataframe(spark, [(1, "a")], "n INT, s STRING")
    assert union_all([df, df.select("s", "n")]).collect() == [(1, "a")] * 2
    with pytest.raises(SchemaMismatchError, match="column n is string"):
        union_all([df, df.withColumn("n", lit("1"))])


def test_parses_columns_and_adds_missing_columns_as_null(spark):
    raw_df = create_dataframe(spark, [(" 7 ", "1.5"), ("x", "y")], "n STRING, x STRING")
    result_df = add_missing_columns(
        parse_columns(raw_df, "n INT, x DOUBLE"), "n INT, flag BOOLEAN"
    )
    assert result_df.collect() == [(7, 1.5, None), (None, None, None)]


def test_profile_distinguishes_nested_values(spark):
    df = create_dataframe(
        spark,
        [(["a, b"], " "), (["a", "b"], "\t"), (None, "")],
        "tags ARRAY<STRING>, `a.b` STRING",
    )
    assert to_multiset(profile_columns(df)) == to_multiset(
        [("tags", 3, 1, 0, 2), ("a.b", 3, 0, 2, 3)]
    )


def test_quarantines_rows_where_predicate_is_null(spark, tmp_path):
    df = create_dataframe(spark, [(1,), (0,), (None,)], "n INT")
    result = load_with_quarantine(df, col("n") > 0, str(tmp_path / "out"))
    assert (to_multiset(result.loaded), to_multiset(result.quarantined)) == (
        to_multiset([(1,)]),
        to_multiset([(0,), (None,)]),
    )


@pytest.mark.parametrize(
    "keep",
    [
        reused,
        lambda df: reused(df, StorageLevel.DISK_ONLY),
        lambda df: cached_view(df, "kept_numbers"),
    ],
)
def test_cached_data_is_computed_once_and_unpersisted_on_failure(spark, keep):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    numbers_df = spark.range(100).mapInArrow(count_rows, "id BIGINT")
    with pytest.raises(InterruptedError), keep(numbers_df) as cached_df:
        assert rows_computed.value == 100
        assert cached_df.agg(F.sum("id")).first() == (4950,)
        assert (rows_computed.value, numbers_df.storageLevel.useDisk) == (100, True)
        raise InterruptedError
    assert numbers_df.storageLevel == StorageLevel.NONE
    assert not spark.catalog.tableExists("kept_numbers")


@pytest.mark.parametrize("n_rows, n_columns", [(8_000, 400), (2_000, 2_000)])
def test_large_grid_is_distributed_across_partitions(spark, n_rows, n_columns):
    cells_df = spark.range(n_rows).selectExpr(
        "id AS r", f"id % {n_columns} AS c", "1 AS n"
    )
    grid_df = aggregates.complete_grid(cells_df, "r", "c")
    partition_sizes = [
        n for _, n in grid_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows * n_columns
    assert len(partition_sizes) > 4 and max(partition_sizes) < sum(partition_sizes) / 3


def test_join_aggregate_splits_hot_key_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "id", "greatest(id, 30000) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.join_aggregate(
            df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
        )
        assert max_partition_size(joined_df.filter("least <= id")) < 20_000
