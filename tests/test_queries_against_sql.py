"""Compare every query that has a SQL equivalent against DuckDB on realistic, edge-case and empty datasets."""

from __future__ import annotations

import importlib

import pytest

from millrace.plans.index import QUERIES
from tests.support import assert_matches_sql, run_sql, settings

# Approximate aggregations, ML models and schema inference are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_delay_percentiles",
    "approx_distinct_addresses",
    "approx_frequent_addresses",
    "feed_schema_inference",
    "fire_response_model",
    "flight_delay_model",
    "loan_default_model",
}
QUERIES_WITH_SQL = sorted(set(QUERIES) - QUERIES_WITHOUT_SQL)

SORT_COLUMNS = {
    "blog_post_job": ["post_id"],
    "candy_totals": ["report", "total"],
    "fire_call_years": ["call_year"],
    "fire_top_call_types": ["n_rows", "call_type"],
    "flights_long_distance": ["distance"],
    "flights_worst_sfo_ord": ["delay", "flight_time"],
}


def expected_sql(name: str) -> str:
    package = QUERIES[name].__module__.rsplit(".", 1)[0]
    return getattr(importlib.import_module(f"{package}.expected_sql"), name.upper())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_results_match_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, expected_sql(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_results_match_sql_without_ansi_mode_or_auto_broadcast(
    spark, awkward_dir, name
):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), awkward_dir, expected_sql(name)
        )


@pytest.mark.parametrize("name", SORT_COLUMNS)
def test_sort_order_matches_sql(spark, data_dir, name):
    columns, expected = run_sql(data_dir, expected_sql(name))
    sort_indices = [columns.index(column) for column in SORT_COLUMNS[name]]
    actual = QUERIES[name](spark, data_dir).collect()
    assert [[row[i] for i in sort_indices] for row in actual] == [
        [row[i] for i in sort_indices] for row in expected
    ]
