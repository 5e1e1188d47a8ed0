"""Helpers for inspecting JSON strings without coercing them to a schema."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    create_map,
    get,
    lit,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

# Sentinel key, generated randomly per process so that it cannot collide with keys in the input.
END_SENTINEL = f"end_{uuid.uuid4().hex}"

# Maps the first four letters of each Spark variant type to its JSON type.
_JSON_TYPES_BY_PREFIX = {
    "VOID": "null",
    "BOOL": "boolean",
    "BIGI": "integer",
    "DECI": "number",
    "DOUB": "number",
    "STRI": "string",
    "ARRA": "array",
    "OBJE": "object",
}


def wrap_with_sentinel(text: Column) -> Column:
    """Wrap ``text`` in a JSON array whose last element is an object with the key ``END_SENTINEL``.

    Spark's parsers stop after the first value and ignore trailing content. The sentinel object is
    the array's second element only if ``text`` is exactly one JSON value.
    """
    return concat(lit("["), text, lit(f',{{"{END_SENTINEL}":0}}]'))


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` as a map from key to variant; null unless it is exactly one JSON object."""
    elements = try_variant_get(
        try_parse_json(wrap_with_sentinel(text)), "$", "array<map<string,variant>>"
    )

    def extract_single_object(parsed: Column) -> Column:
        return when(get(parsed, 1)[END_SENTINEL].isNotNull(), get(parsed, 0))

    # Bind the array to a lambda variable so that the text is parsed once instead of once per reference.
    return transform(array(elements), extract_single_object)[0]


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, integer (within 64 bits), number, string, array or object."""
    type_map = create_map(
        *(lit(text) for entry in _JSON_TYPES_BY_PREFIX.items() for text in entry)
    )
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 4))


def json_string_value(value: Column) -> Column:
    """Return the value of a string variant; null for other types, which cannot be cast to binary."""
    return value.try_cast("binary").cast("string")
