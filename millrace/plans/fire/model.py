"""Regression model for predicting unit response delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, log1p

from millrace.functions.numbers import clamp
from millrace.operators.models import FeatureSpec, fit_linear_regression
from millrace.plans.fire.reports import call_year

FEATURE_COLUMNS = (
    "call_type",
    "unit_type",
    "final_priority",
    "neighborhood",
    "battalion",
    "als_unit",
)
MAX_VALID_DELAY_MINUTES = 30.0


def predict_response_delays(calls: DataFrame, cutoff_year: int = 2021) -> DataFrame:
    """Train on the years before ``cutoff_year`` and predict delays from that year onward.

    Dispatches with an out-of-range delay or invalid date are excluded. The target is log-transformed,
    so feature effects are multiplicative and the long tail does not inflate typical predictions.
    """
    valid_df = calls.filter(col("delay").between(0, MAX_VALID_DELAY_MINUTES))
    is_training = call_year() < cutoff_year
    features = FeatureSpec({name: col(name) for name in FEATURE_COLUMNS})
    predict = fit_linear_regression(
        valid_df.filter(is_training), log1p("delay"), features, penalty=2.0
    )
    predicted_delay = clamp(expm1("log_delay"), 0.0, MAX_VALID_DELAY_MINUTES)
    predictions_df = predict(valid_df.filter(~is_training), "log_delay")
    return predictions_df.select(
        "call_number", "unit_id", "delay", predicted_delay.alias("predicted_delay")
    )
