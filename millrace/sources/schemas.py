"""Convert, compare and merge schemas given as DDL strings or ``StructType``."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

Schema = StructType | str


class SchemaMismatchError(ValueError):
    """Raised when columns or data types do not match the expected schema."""


def to_struct_type(schema: Schema) -> StructType:
    """Convert ``schema`` to a ``StructType``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_string_schema(schema: Schema) -> StructType:
    """Return ``schema`` with every column type replaced by ``StringType``."""
    return StructType(
        [StructField(name, StringType()) for name in to_struct_type(schema).names]
    )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _find_type_conflicts(expected: StructType, actual: StructType) -> list[str]:
    expected_types = _get_column_types(expected)
    return [
        f"column {name} is {actual_type}, expected {expected_types[name]}"
        for name, actual_type in _get_column_types(actual).items()
        if expected_types.get(name, actual_type) != actual_type
    ]


def require_same_columns(expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatchError`` listing each mismatch if column names or types differ. Order is ignored."""
    errors = [
        *(
            f"column {name} is missing"
            for name in expected.names
            if name not in actual.names
        ),
        *(
            f"column {name} is not expected"
            for name in actual.names
            if name not in expected.names
        ),
        *_find_type_conflicts(expected, actual),
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def merge_schemas(current: StructType, incoming: StructType) -> StructType:
    """Return ``current`` with the new columns of ``incoming`` appended. Shared columns must have the same type."""
    new_fields = [field for field in incoming if field.name not in current.names]
    existing_names = {name.lower() for name in current.names}
    errors = _find_type_conflicts(current, incoming) + [
        f"column {field.name} differs from an existing one only in case"
        for field in new_fields
        if field.name.lower() in existing_names
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return StructType([*current, *new_fields]).toNullable()
