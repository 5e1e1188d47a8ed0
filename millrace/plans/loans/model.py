"""Loan default prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, lit, log, try_divide

from millrace.functions.conditions import all_not_null, is_true
from millrace.functions.numbers import clamp, finite_or_null
from millrace.operators.models import FeatureSpec, fit_logistic_regression

# Values imputed when a loan's interest rate or loan-to-income ratio is missing.
TYPICAL_RATE_PCT = 13.0
TYPICAL_LOAN_TO_INCOME_RATIO = 0.2


def _build_origination_features() -> FeatureSpec:
    """Build the rate, loan-to-income and term features. The paid amount is excluded to avoid target leakage."""
    scaled_rate = (finite_or_null(col("rate_pct")) - TYPICAL_RATE_PCT) / 5
    log_loan_to_income = log(
        try_divide("funded_cents", "income_cents") / TYPICAL_LOAN_TO_INCOME_RATIO
    )
    return FeatureSpec(
        categories={"term": col("term_months")},
        numbers={
            "rate": bround(clamp(scaled_rate, -4.0, 4.0), 1),
            "burden": bround(clamp(log_loan_to_income, -3.0, 3.0), 1),
        },
    )


def predict_defaults(
    loans: DataFrame, training_cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Train on labeled loans issued before ``training_cutoff`` and score all other loans."""
    is_training = is_true(
        all_not_null("defaulted") & (col("issued_on") < lit(training_cutoff))
    )
    predict = fit_logistic_regression(
        loans.filter(is_training),
        col("defaulted"),
        _build_origination_features(),
        penalty=1.0,
    )
    return predict(loans.filter(~is_training), "p_default").select(
        "loan_id", "defaulted", "p_default"
    )
