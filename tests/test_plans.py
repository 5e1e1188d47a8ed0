"""Tests for physical plans: predicate pushdown, column pruning, shuffles and operators, including Python UDFs."""

from __future__ import annotations

import re

import pytest

from millrace.plans.index import QUERIES
from tests.support import get_physical_plan, settings


@pytest.fixture
def plan(spark, sample_dir):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


def count_nodes(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, pushed_filter, n_columns",
    [
        ("fire_non_medical_calls", "Not(EqualTo(call_type,Medical Incident))", 3),
        ("fire_slow_responses", "GreaterThan(delay,5.0)", 3),
        ("fire_slowest_neighborhoods", "GreaterThan(delay,5.0)", 3),
        ("flights_long_distance", "GreaterThan(distance,1000)", 3),
        ("flights_worst_sfo_ord", "EqualTo(destination,ORD)", 4),
        ("flight_status_labels", "StringStartsWith(date_code,01010)", 5),
        ("flight_monthly_pivot", "EqualTo(origin,SEA)", 4),
    ],
)
def test_predicate_pushdown_and_column_pruning(plan, name, pushed_filter, n_columns):
    [(scan_filters, read_schema)] = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan(name)
    )
    assert pushed_filter in scan_filters
    assert read_schema.count(":") == n_columns


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("blog_campaign_sets", 0),
        ("fire_call_timestamps", 0),
        ("flights_union_slice", 0),
        ("flights_with_origin_airport", 0),
        ("loans_compaction", 0),
        ("origin_worst_flights", 0),
        ("temperature_mean_fahrenheit", 0),
        ("temperature_single_readings", 0),
        ("approx_distinct_addresses", 1),
        ("country_traffic_balance", 1),
        ("fire_call_rollup", 1),
        ("mean_age_by_name", 1),
        ("loan_vintage_progress", 2),
        ("loans_upsert", 2),
    ],
)
def test_number_of_shuffles(plan, name, n_shuffles):
    assert count_nodes(plan(name), "Exchange") == n_shuffles


@pytest.mark.parametrize(
    "name, node",
    [
        ("flights_worst_sfo_ord", "TakeOrderedAndProject"),
        ("fire_top_call_types", "TakeOrderedAndProject"),
        ("campaign_top_authors", "WindowGroupLimit"),
        ("flights_with_origin_airport", "BroadcastHashJoin"),
        ("flights_unlisted_destination", "BroadcastHashJoin"),
        ("loan_changes_with_loans", "SortMergeJoin"),
        ("cube_row_function", "ArrowEvalPython"),
        ("cube_batch_function", "ArrowEvalPython"),
    ],
)
def test_plan_contains_expected_operator(plan, name, node):
    assert count_nodes(plan(name), node) > 0
