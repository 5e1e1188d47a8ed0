"""Per-row array expressions that avoid exploding and regrouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    lit,
    nullif,
    sort_array,
)

from millrace.functions.numbers import integer_divide


def distinct_non_null(values: Column) -> Column:
    """Return the distinct non-null elements in order of first appearance."""
    return array_except(values, array(lit(None)))


def sorted_set(values: Column) -> Column:
    """Return the distinct non-null elements in ascending order."""
    return sort_array(distinct_non_null(values))


def whole_mean(values: Column) -> Column:
    """Return an integer array's mean, truncated toward zero; null if the array is null, empty or contains a null."""
    length = array_size(values)
    return aggregate(
        values,
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
        lambda acc: integer_divide(acc, nullif(length, lit(0))),
    )
