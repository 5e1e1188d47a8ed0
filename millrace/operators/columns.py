"""Helpers for conforming DataFrame columns to a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.functions.text import parse_as, strip
from millrace.sources.schemas import Schema, to_struct_type


def add_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add a typed null column for each field of ``schema`` that is missing from ``df``."""
    missing_fields = (
        field for field in to_struct_type(schema) if field.name not in df.columns
    )
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def parse_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Parse the string columns named in ``schema`` into their declared types. Malformed values become null.

    Leading and trailing whitespace is ignored.
    """
    return df.withColumns(
        {
            f.name: parse_as(strip(col(f.name)), f.dataType)
            for f in to_struct_type(schema)
        }
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
