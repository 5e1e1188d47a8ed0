"""Helpers for combining conditions and building conditional labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, lit, when

Condition = Column | str


def as_condition(condition: Condition) -> Column:
    """Convert a SQL expression string to a Column; return a Column unchanged."""
    return expr(condition) if isinstance(condition, str) else condition


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Return true where all of the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def is_true(condition: Condition) -> Column:
    """Evaluate ``condition`` with null treated as false, so that its negation keeps rows with nulls."""
    return as_condition(condition).eqNullSafe(True)


def first_matching_label(
    conditions_by_label: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching condition, or ``otherwise`` if none matches."""
    (label, condition), *rest = conditions_by_label.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def null_column_names(*columns: str) -> Column:
    """Return the comma-separated names of the null columns in the given order; empty if there are none."""
    return concat_ws(",", *(when(col(name).isNull(), name) for name in columns))
