"""Scalar and vectorized cube functions in plain Python, as examples for writing UDFs."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CUBE_ROOT_OF_INT64_LIMIT = 1 << 21


def cube(value: int) -> int:
    """Return the exact cube of an integer."""
    return value**3


def cube_batch(values: pd.Series) -> pd.Series:
    """Return the exact cube of each integer, or NA where the result would overflow int64."""
    int64_values = values.astype("Int64")
    in_range = int64_values.between(
        -_CUBE_ROOT_OF_INT64_LIMIT, _CUBE_ROOT_OF_INT64_LIMIT, inclusive="left"
    )
    return int64_values.where(in_range) ** 3
