"""Logistic regression model for predicting departure delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from millrace.functions.conditions import all_not_null
from millrace.functions.dates import is_packed_time
from millrace.operators.models import FeatureSpec, fit_logistic_regression
from millrace.plans.flights.terms import ROUTE_COLUMNS, is_delayed


def predict_delays(flights: DataFrame, last_training_day: int = 21) -> DataFrame:
    """Train on flights through ``last_training_day`` of each month and predict delay probability for the rest.

    Delays accumulate over the day and vary by season and departure airport. Using only hour, month
    and origin as features reduces any number of flights to a few hundred training rows per airport.
    """
    month, day, hour = (substring("date_code", start, 2) for start in (1, 3, 5))
    valid_df = flights.filter(all_not_null("delay") & is_packed_time(col("date_code")))
    is_training = day <= f"{last_training_day:02}"
    features = FeatureSpec(
        {"month": month, "hour": hour, "origin": col("origin")}, hash_buckets=1 << 16
    )
    predict = fit_logistic_regression(
        valid_df.filter(is_training), is_delayed(), features, penalty=4.0
    )
    test_df = valid_df.filter(~is_training).select(
        "date_code", *ROUTE_COLUMNS, "distance", is_delayed().alias("is_delayed")
    )
    return predict(test_df, "p_delayed")
