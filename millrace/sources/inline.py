"""Create small DataFrames from in-memory rows, such as lookup tables and settings."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.schemas import Schema, SchemaMismatchError, to_struct_type


def create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema | Sequence[str]
) -> DataFrame:
    """Create a DataFrame from tuples, lists or ``Row`` objects, matching values to columns by position.

    ``schema`` is a DDL string, a ``StructType``, or a sequence of column names, in which case types are
    inferred. A row that does not match raises ``SchemaMismatchError`` immediately. The rows are embedded
    in the query plan, so Spark knows their size and needs no Python worker to read them.
    """
    declared_schema = (
        to_struct_type(schema)
        if isinstance(schema, (str, StructType))
        else list(schema)
    )
    records = [tuple(row) for row in rows]
    for row in records:
        if len(row) != len(declared_schema):
            raise SchemaMismatchError(
                f"{row} has {len(row)} values, expected {len(declared_schema)}"
            )
    try:
        verified_schema = spark.createDataFrame(
            records, declared_schema, verifySchema=True
        ).schema
        arrow_table = pa.Table.from_pylist(
            [dict(zip(verified_schema.names, row)) for row in records],
            to_arrow_schema(verified_schema),
        )
    except (TypeError, ValueError) as error:
        raise SchemaMismatchError(str(error)) from error
    return spark.createDataFrame(arrow_table, verified_schema)
