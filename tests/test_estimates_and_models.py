"""Tests of approximate aggregations against exact results, and of models on held-out data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, substring, when, year

from millrace.plans.fire.model import predict_response_delays
from millrace.plans.fire.reports import call_year
from millrace.plans.flights.expected_sql import FLIGHT_TIME
from millrace.plans.flights.model import predict_delays
from millrace.plans.index import QUERIES
from millrace.plans.loans.model import predict_defaults
from millrace.sources.datasets import load
from tests.support import assert_matches_sql, run_sql

VALID_CALLS_SQL = """
FROM fire_calls WHERE delay BETWEEN 0 AND 30 AND regexp_full_match(call_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
AND year(try_strptime(call_date, '%m/%d/%Y'))
"""


def test_distinct_addresses(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        "SELECT neighborhood, count(*), count(DISTINCT address) FROM fire_calls GROUP BY 1",
    )
    actual = {
        name: counts
        for name, *counts in QUERIES["approx_distinct_addresses"](
            spark, data_dir
        ).collect()
    }
    assert actual == {
        name: [n_rows, pytest.approx(n, rel=0.05, abs=2)] for name, n_rows, n in exact
    }


def test_frequent_addresses(spark, data_dir):
    exact = dict(
        run_sql(
            data_dir,
            "SELECT address, count(*) FROM fire_calls WHERE address NOT NULL GROUP BY 1",
        )[1]
    )
    error_bound = sum(exact.values()) / 1000
    actual = dict(QUERIES["approx_frequent_addresses"](spark, data_dir).collect())
    assert {
        address for address, n_rows in exact.items() if n_rows > 2 * error_bound
    } <= set(actual)
    assert all(
        exact[address] >= error_bound and abs(exact[address] - n_rows) <= error_bound
        for address, n_rows in actual.items()
    )


def test_delay_percentiles(spark, data_dir):
    statement = "SELECT origin, list_sort(list(delay)) FROM flights WHERE delay NOT NULL GROUP BY 1"
    delays = dict(run_sql(data_dir, statement)[1])
    actual = QUERIES["approx_delay_percentiles"](spark, data_dir).collect()
    assert {row.origin: row.n_delays for row in actual} == {
        origin: len(values) for origin, values in delays.items()
    }
    for origin, n_delays, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = bisect_left(delays[origin], estimate)
            upper_rank = bisect_right(delays[origin], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / n_delays - 0.005
                <= quantile
                <= upper_rank / n_delays + 0.005
            )


def area_under_roc(predictions: list[tuple[bool, float]]) -> float:
    negatives = sorted(score for label, score in predictions if not label)
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for label, score in predictions
        if label
    ]
    return fmean(doubled_ranks) / 2 / len(negatives)


@pytest.mark.parametrize(
    "name, columns, least_area, largest_bias",
    [
        ("flight_delay_model", ["is_delayed", "p_delayed"], 0.67, 0.03),
        ("loan_default_model", ["defaulted", "p_default"], 0.72, 0.07),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, sample_dir, name, columns, least_area, largest_bias
):
    predictions = QUERIES[name](spark, sample_dir).select(*columns).dropna().collect()
    assert area_under_roc(predictions) >= least_area
    assert (
        abs(fmean(probability - label for label, probability in predictions))
        <= largest_bias
    )


def test_response_model_outperforms_mean_baseline(spark, sample_dir):
    _, [(mean,)] = run_sql(sample_dir, f"SELECT avg(delay) {VALID_CALLS_SQL} < 2021")
    rows = QUERIES["fire_response_model"](spark, sample_dir).collect()
    model_mae = fmean(abs(row.delay - row.predicted_delay) for row in rows)
    assert model_mae <= 0.8 * fmean(abs(row.delay - mean) for row in rows)


@pytest.mark.parametrize(
    "name, highest, held_out",
    [
        (
            "flight_delay_model",
            1,
            f"""SELECT date_code, origin, destination, distance, delay > 10 AS is_delayed
                FROM flights WHERE delay IS NOT NULL AND day({FLIGHT_TIME}) > 21""",
        ),
        (
            "loan_default_model",
            1,
            "SELECT loan_id, defaulted FROM loans WHERE defaulted IS NULL OR (issued_on < '2022-01-01') IS NOT TRUE",
        ),
        (
            "fire_response_model",
            30,
            f"SELECT call_number, unit_id, delay {VALID_CALLS_SQL} >= 2021",
        ),
    ],
    ids=["flights", "loans", "fire"],
)
def test_every_held_out_row_gets_a_prediction(spark, data_dir, name, highest, held_out):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result.drop(result.columns[-1]), data_dir, held_out)
    assert all(
        math.isfinite(row[-1]) and 0 <= row[-1] <= highest for row in result.collect()
    )


@pytest.mark.parametrize("name", ["loan_default_model", "fire_response_model"])
def test_models_work_in_session_with_observed_metrics(spark, awkward_dir, name):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert len({row[-1] for row in QUERIES[name](spark, awkward_dir).collect()}) > 1


def assert_same_predictions(expected_df, actual_df) -> None:
    expected, actual = (
        sorted(row[-1] for row in df.collect()) for df in (expected_df, actual_df)
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_held_out_flight_delays_do_not_leak_into_model(spark, sample_dir):
    flights = load(spark, sample_dir, "flights")
    altered = when(substring("date_code", 3, 2) > "21", 40 - col("delay")).otherwise(
        col("delay")
    )
    assert_same_predictions(
        predict_delays(flights), predict_delays(flights.withColumn("delay", altered))
    )


def test_held_out_labels_and_payments_do_not_leak_into_model(spark, sample_dir):
    loans = load(spark, sample_dir, "loans")
    altered = {
        "defaulted": when(year("issued_on") < 2022, col("defaulted")),
        "paid_cents": lit(0),
    }
    assert_same_predictions(
        predict_defaults(loans), predict_defaults(loans.withColumns(altered))
    )


def test_held_out_response_delays_do_not_leak_into_model(spark, sample_dir):
    calls = load(spark, sample_dir, "fire_calls")
    altered = when(call_year() >= 2021, 30 - col("delay")).otherwise(col("delay"))
    assert_same_predictions(
        predict_response_delays(calls),
        predict_response_delays(calls.withColumn("delay", altered)),
    )
