"""Tests that queries match their reference SQL and that JVM-only operators run no Python on executors."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from millrace.llm import expected_sql, queries, quotations
from millrace.llm.__main__ import main
from millrace.sources.datasets import dataset_path
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlaps, queries.near_duplicate_groups]
)
def test_query_matches_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(dataset_path(sample_dir, name)).create_view(name)
        expected = connection.sql(getattr(expected_sql, query.__name__.upper()))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_cli_output_persists_after_scratch_cleanup(
    spark, sample_dir, documents, tmp_path
):
    main(["balanced_shards", sample_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == documents.count()


def chats(spark, data_dir):
    messages_df = spark.read.parquet(dataset_path(data_dir, "conversations")).toDF(
        "thread_id", "position", "role", "text"
    )
    return quotations.format_chats(quotations.link_replies(messages_df))


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlaps, queries.document_licenses, chats]
)
def test_plans_use_only_jvm_operators_and_equi_joins(
    spark, sample_dir, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(query(spark, sample_dir)))
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
