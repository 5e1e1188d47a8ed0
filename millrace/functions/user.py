"""Helpers for wrapping Python functions as UDFs.

Built-in expressions are much faster, so use these only for logic with no built-in equivalent.
Both scalar and pandas UDFs transfer data as Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def _as_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def register_scalar_udf(
    spark: SparkSession, name: str, func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Register ``func`` as a scalar SQL UDF called ``name``, and return it for DataFrame use.

    Spark does not guarantee predicate evaluation order, so ``x IS NOT NULL AND f(x) > 0`` does not guard
    against nulls. The UDF therefore does its own check and returns null without calling ``func`` if any
    argument is null. An integer result that overflows ``return_type`` also becomes null.
    """
    spark_type = _as_data_type(return_type)
    arrow_type = to_arrow_type(spark_type)
    limit = 1 << (arrow_type.bit_width - 1) if pa.types.is_integer(arrow_type) else None

    def call_null_safe(*args):
        result = None if any(arg is None for arg in args) else func(*args)
        return (
            result
            if result is None or limit is None or -limit <= result < limit
            else None
        )

    return spark.udf.register(name, udf(call_null_safe, spark_type, useArrow=True))


def make_pandas_udf(
    func: Callable[..., pd.Series], return_type: DataType | str
) -> Callable[..., Column]:
    """Create a vectorized UDF from a function that maps pandas Series to a Series of the same length.

    Integers and booleans are passed as pandas nullable dtypes. A plain pandas UDF converts any batch
    containing a null to floats, so a value could lose precision depending on the other rows in its batch.
    """
    spark_type = _as_data_type(return_type)
    arrow_type = to_arrow_type(spark_type)
    nullable_types = {
        pa.bool_(): pd.BooleanDtype(),
        pa.int8(): pd.Int8Dtype(),
        pa.int16(): pd.Int16Dtype(),
        pa.int32(): pd.Int32Dtype(),
        pa.int64(): pd.Int64Dtype(),
    }

    def process_batch(*arrays: pa.Array) -> pa.Array:
        result = func(
            *(array.to_pandas(types_mapper=nullable_types.get) for array in arrays)
        )
        return pa.Array.from_pandas(result, type=arrow_type)

    return arrow_udf(process_batch, spark_type)
