"""String parsing expressions. Unparseable values become null, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, IntegralType


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``; unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return matches_fully(text, r"\s*")


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks from ``text``."""
    return btrim(text, lit(" \t\n\r\f\v"))


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an optional sign followed by ASCII digits; null if the value overflows ``data_type``."""
    return when(matches_fully(text, "[+-]?[0-9]+"), text.try_cast(data_type))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, using the strict ``parse_integer`` for integral types."""
    return (
        parse_integer(text, data_type)
        if isinstance(data_type, IntegralType)
        else text.try_cast(data_type)
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, removing enclosing quotes and unescaping doubled quotes."""
    quoted_pattern = '"(?:[^"]++|"")*+"'
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({quoted_pattern}|[^,]*),")
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(
            field.startswith('"') & matches_fully(field, quoted_pattern), unescaped
        ).otherwise(field)

    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def percent_decode(path: Column) -> Column:
    """Percent-decode a path or name reported by Spark. Plus signs are preserved, not decoded as spaces."""
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)
