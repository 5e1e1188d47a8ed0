"""Read CSV and JSON feeds, validating each line against a declared schema.

Spark's built-in readers coerce values where possible and validate only the columns that a query uses.
These feed readers validate the whole line and preserve the raw text of malformed lines. They return
``file_name``, the schema's columns and ``bad_line``; each row has either parsed values or a ``bad_line``.
Files are split across tasks like any text input, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    assert_true,
    col,
    concat,
    format_string,
    from_json,
    get,
    is_variant_null,
    lit,
    nullif,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    VariantType,
)

from millrace.functions.conditions import all_of, is_true
from millrace.functions.json import END_SENTINEL, wrap_with_sentinel, json_string_value
from millrace.functions.text import csv_fields, is_blank, parse_as
from millrace.sources.deliveries import read_with_file_metadata
from millrace.sources.schemas import Schema, to_struct_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def _select_values_or_bad_line(
    lines_df: DataFrame, column_names: Sequence[str], is_valid: Column
) -> DataFrame:
    flagged_df = lines_df.withColumn("_is_good", is_true(is_valid))
    return flagged_df.select(
        "file_name",
        *(when(col("_is_good"), col(name)).alias(name) for name in column_names),
        when(~col("_is_good"), col("_line")).alias("bad_line"),
    )


def _is_run_start(key: Column) -> Column:
    """Flag rows whose ``key`` differs from the previous key in the same task, ignoring null keys.

    No built-in function can access the previous row without a shuffle. Only the keys are sent to Python.
    """

    def flag_key_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_key = None
        for batch in batches:
            keys = batch.drop_null().to_numpy()
            is_start = np.zeros(len(batch), bool)
            if len(keys):
                is_start[np.asarray(batch.is_valid())] = np.append(
                    keys[0] != previous_key, keys[1:] != keys[:-1]
                )
                previous_key = keys[-1]
            yield pa.array(is_start)

    return arrow_udf(flag_key_changes, "boolean").asNondeterministic()(key)


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read text files into one row per ``line``, with ``folder`` and ``file_name``. Blank lines become null.

    ``is_first`` marks each file's first non-blank line. Spark's CSV reader could skip that line as a header,
    but it would also drop the lines of control characters left by a corrupted transfer.
    """
    lines_df = read_with_file_metadata(spark, path, "text", recursive=recursive)
    lines_df = lines_df.withColumn("line", when(~is_blank(col("value")), col("value")))
    file_key = when(
        col("line").isNotNull() & (col("split_start") == 0),
        xxhash64("folder", "file_name"),
    )
    return lines_df.select(
        "folder", "file_name", "line", _is_run_start(file_key).alias("is_first")
    )


def _read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each data line with its file name and fields. Spark's CSV parser would fail on too many fields."""
    lines_df = read_lines(spark, path).filter("line IS NOT NULL AND NOT is_first")
    return lines_df.select(
        "file_name",
        col("line").alias("_line"),
        csv_fields(col("line")).alias("_fields"),
    )


def _get_field(index: int) -> Column:
    return nullif(get("_fields", index), lit(""))


def read_csv_as_text(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read CSV files with a header as string columns. Empty and missing fields are null; extra ones are ignored."""
    return _read_csv_lines(spark, path).select(
        *(_get_field(index).alias(name) for index, name in enumerate(column_names))
    )


def read_csv_feed(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files with a header and one record per line.

    A line is valid if its field count matches the schema and each field is either empty (read as
    null) or parses as its column's type.
    """
    struct_type = to_struct_type(schema)
    values = {}
    checks = [array_size("_fields") == len(struct_type)]
    for index, field in enumerate(struct_type):
        values[field.name] = parse_as(_get_field(index), field.dataType)
        checks.append(col(field.name).isNotNull() | _get_field(index).isNull())
    return _select_values_or_bad_line(
        _read_csv_lines(spark, path).withColumns(values),
        struct_type.names,
        all_of(checks),
    )


def _json_document_schema(schema: StructType) -> StructType:
    """Build the schema for parsing a wrapped JSON line, reading string columns as variants.

    Spark is strict about numbers and booleans, but would coerce any value to a string.
    """
    record_schema = StructType()
    for field in schema:
        if not isinstance(
            field.dataType, (StringType, BooleanType, IntegralType, DoubleType)
        ):
            raise TypeError(
                f"a JSON feed has text, boolean, integer and double columns, not {field.simpleString()}"
            )
        record_schema.add(
            field.name,
            VariantType() if isinstance(field.dataType, StringType) else field.dataType,
        )
    return (
        StructType()
        .add("records", ArrayType(record_schema.add(END_SENTINEL, "integer")))
        .add("misfit", "string")
    )


def read_json_feed(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON Lines files.

    A line is valid if it contains exactly one object in which each schema field is missing, null,
    or of the declared type: ``"7"`` and ``7.0`` are not integers, and ``7`` is not a string.
    Extra fields are ignored.
    """
    struct_type = to_struct_type(schema)
    document = concat(lit('{"records":'), wrap_with_sentinel(col("_line")), lit("}"))
    lines_df = (
        read_with_file_metadata(spark, path, "text")
        .select("file_name", col("value").alias("_line"))
        .filter(~is_blank(col("_line")))
        .withColumn(
            "_parsed",
            from_json(
                document, _json_document_schema(struct_type), _STRICT_JSON_OPTIONS
            ),
        )
    )
    record = get("_parsed.records", 0)
    next_record = get("_parsed.records", 1)
    values = {name: record[name] for name in struct_type.names}
    checks = [
        col("_parsed.misfit").isNull(),
        record.isNotNull(),
        next_record[END_SENTINEL].isNotNull(),
    ]
    for name in (
        field.name for field in struct_type if isinstance(field.dataType, StringType)
    ):
        values[name] = json_string_value(record[name])
        checks.append(
            col(name).isNotNull()
            | record[name].isNull()
            | is_variant_null(record[name])
        )
    return _select_values_or_bad_line(
        lines_df.withColumns(values), struct_type.names, all_of(checks)
    )


def get_valid_lines(feed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines of a feed, with their file names."""
    return feed_df.filter(col("bad_line").isNull()).drop("bad_line")


def get_malformed_lines(feed_df: DataFrame) -> DataFrame:
    """Return the malformed lines of a feed, with their file names."""
    return feed_df.filter(col("bad_line").isNotNull()).select("file_name", "bad_line")


def fail_on_malformed_line(feed_df: DataFrame) -> DataFrame:
    """Return the parsed lines of a feed. A malformed line fails the query, regardless of the columns selected."""
    error_message = format_string("malformed line in %s: %s", "file_name", "bad_line")
    return feed_df.filter(
        assert_true(col("bad_line").isNull(), error_message).isNull()
    ).drop("bad_line")
