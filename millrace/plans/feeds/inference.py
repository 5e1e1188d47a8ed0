"""Per-file schema inference and schema drift detection within each feed.

Spark's built-in inference returns one schema per read, so it would require a separate job for each
file. This module processes all files together: it infers a type for every value, then merges the
types per file and column with a regular aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    every,
    get,
    greatest,
    inline_outer,
    instr,
    lit,
    lower,
    map_entries,
    mode,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    try_variant_get,
    when,
)

from millrace.functions.conditions import all_not_null, first_matching_label
from millrace.functions.json import json_type, parse_json_object
from millrace.functions.text import csv_fields, matches_fully, is_blank
from millrace.operators.joins import join_on
from millrace.scratch import materialize
from millrace.sources.feeds import read_lines

# Ordered from narrowest to widest.
NUMERIC_TYPES = ("int", "bigint", "double")
NON_NUMERIC_TYPES = ("boolean", "array", "object")

_FILE_KEY_COLUMNS = ("feed", "file_name", "file_format")
_JSON_MEMBER_PATTERN = r'^\s*"(?:[^"\\]++|\\.)*+"\s*:'
_VALUE_SCHEMA = "STRUCT<column_name STRING, position INT, text STRING, json VARIANT>"


def _infer_csv_value_type(text: Column) -> Column:
    """Infer a CSV field's type, or null if empty. Zero-padded codes stay strings to preserve leading zeros."""
    is_integer = matches_fully(text, "[+-]?(?:0|[1-9][0-9]*)")
    type_conditions = {
        "int": is_integer & text.try_cast("int").isNotNull(),
        "bigint": is_integer & text.try_cast("bigint").isNotNull(),
        "double": matches_fully(
            text, r"[+-]?(?!0[0-9])(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
        ),
        "boolean": lower(text).isin("true", "false"),
        "string": text != "",
    }
    return first_matching_label(type_conditions)


def _infer_json_value_type(value: Column, kind: Column) -> Column:
    integer_type = when(
        try_variant_get(value, "$", "int").isNull(), "bigint"
    ).otherwise("int")
    return (
        when(kind == "integer", integer_type)
        .when(kind == "number", "double")
        .when(kind != "null", kind)
    )


def split_into_lines(files: DataFrame, lines_per_chunk: int = 10_000) -> DataFrame:
    """Explode (feed, file_name, file_text) rows into non-blank lines, flagging each file's first with ``is_first``.

    A blank file yields one null line. Lines are repartitioned in chunks so large files are parsed in parallel.
    """
    lines = col("lines")
    chunk_starts = sequence(
        lit(1), greatest(array_size(lines), lit(1)), lit(lines_per_chunk)
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice(lines, start, lines_per_chunk)
    )
    return (
        files.withColumn(
            "lines", F.filter(split("file_text", r"\r\n?|\n"), lambda x: ~is_blank(x))
        )
        .select("feed", "file_name", posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition("file_name", "chunk_no")
        .select(
            "feed",
            "file_name",
            "chunk_no",
            posexplode_outer("chunk").alias("line_no", "line"),
        )
        .select(
            "feed",
            "file_name",
            "line",
            (col("chunk_no") + col("line_no") == 0).alias("is_first"),
        )
    )


def _member_indent(line: Column) -> Column:
    """Return the indentation of a line that starts with a JSON member, or null for any other line."""
    return when(line.rlike(_JSON_MEMBER_PATTERN), instr(line, '"'))


def _with_format_and_header(lines: DataFrame) -> DataFrame:
    """Add the detected file format to each line and, for CSV, the header and its column names.

    A file is indented JSON if its first line has only opening brackets and other lines start with members,
    and JSON if most of its lines open an object. Duplicate column names are suffixed with their position.
    """
    line = col("line")
    file_keys = ["feed", "file_name"]
    file_stats_df = lines.groupBy(*file_keys).agg(
        count(line).alias("n_lines"),
        count_if(line.rlike(r"^[\s\[]*\{")).alias("n_objects"),
        F.min(_member_indent(line)).alias("outer_indent"),
        get(collect_list(when(col("is_first"), line)), 0).alias("header"),
    )
    format_conditions = {
        "empty": col("n_lines") == 0,
        "indented_json": matches_fully(col("header"), r"[\s\[{]+")
        & col("outer_indent").isNotNull(),
        "json": col("n_objects") * 2 > col("n_lines"),
    }

    def dedupe_name(name: Column, index: Column) -> Column:
        return when(array_position("names", name) > index, name).otherwise(
            concat_ws("#", name, index + 1)
        )

    layouts_df = file_stats_df.withColumn(
        "file_format", first_matching_label(format_conditions, "csv")
    )
    layouts_df = layouts_df.withColumn(
        "header", when(col("file_format") == "csv", col("header"))
    )
    layouts_df = layouts_df.withColumn("names", csv_fields(col("header"))).withColumn(
        "names", transform("names", dedupe_name)
    )
    return join_on(
        lines, materialize(layouts_df, "file-layouts"), file_keys, right_size="small"
    )


def _extract_top_level_members(lines: DataFrame) -> DataFrame:
    """For indented JSON, keep only the least indented member lines and wrap each as a standalone object."""
    line = col("line")
    is_indented = col("file_format") == "indented_json"
    member = regexp_replace(line, r"[\s,]+$", "")
    suffix = (
        when(member.endswith("{"), "}}").when(member.endswith("["), "]}").otherwise("}")
    )
    filtered_df = lines.filter(
        ~is_indented | (_member_indent(line) == col("outer_indent"))
    )
    return filtered_df.withColumn(
        "line", when(is_indented, concat(lit("{"), member, suffix)).otherwise(line)
    )


def _explode_values(lines: DataFrame) -> DataFrame:
    """Return one row per CSV field (position and text) or JSON member. A line with no values yields nulls."""
    column_names = col("names")
    is_json = col("file_format").endswith("json")

    def build_csv_struct(field: Column, index: Column) -> Column:
        text = when(col("line") != col("header"), field)
        return struct(column_names[index], index + 1, text, lit(None)).cast(
            _VALUE_SCHEMA
        )

    def build_json_struct(member: Column) -> Column:
        return struct(member["key"], lit(None), lit(None), member["value"]).cast(
            _VALUE_SCHEMA
        )

    csv_values = when(
        array_size("fields") == array_size(column_names),
        transform("fields", build_csv_struct),
    )
    json_values = transform(
        map_entries(parse_json_object(col("line"))), build_json_struct
    )
    return (
        lines.withColumn("fields", when(~is_json, csv_fields(col("line"))))
        .withColumn("values", when(is_json, json_values).otherwise(csv_values))
        .withColumn("is_unreadable", col("line").isNotNull() & col("values").isNull())
        .select(*_FILE_KEY_COLUMNS, "is_unreadable", inline_outer("values"))
    )


def _with_value_type(values: DataFrame) -> DataFrame:
    """Add each value's inferred type. Running after the explode allows codegen; a lambda would be interpreted."""
    value_type = coalesce(
        _infer_csv_value_type(col("text")),
        _infer_json_value_type(col("json"), col("kind")),
    )
    return values.withColumn("kind", json_type(col("json"))).withColumn(
        "value_type", value_type
    )


def file_columns(lines: DataFrame) -> DataFrame:
    """Return each file's columns with their position (CSV only), inferred_type and non-null count.

    Numeric types widen from int to bigint to double; other mixed types fall back to string. A file that is
    empty or has lines with no values also gets a row with a null column_name, which counts unparseable lines.
    """
    value_type = col("value_type")
    type_conditions = {
        **{
            name: every(value_type.isin(*NUMERIC_TYPES[: index + 1]))
            for index, name in enumerate(NUMERIC_TYPES)
        },
        **{name: every(value_type == name) for name in NON_NUMERIC_TYPES},
        "string": count(value_type) > 0,
    }
    return (
        _with_value_type(
            _explode_values(_extract_top_level_members(_with_format_and_header(lines)))
        )
        .groupBy(*_FILE_KEY_COLUMNS, "column_name")
        .agg(
            F.min("position").alias("position"),
            first_matching_label(type_conditions).alias("inferred_type"),
            count_if(value_type.isNotNull() | col("is_unreadable")).alias("n_values"),
        )
    )


def _infer_majority_schema(columns_df: DataFrame) -> DataFrame:
    """Return the columns present in more than half of a feed's files, with their most common type and position."""
    file_counts_df = columns_df.groupBy("feed").agg(
        count_distinct("file_name").alias("files_in_feed")
    )
    return (
        columns_df.filter(all_not_null("column_name"))
        .groupBy("feed", "column_name")
        .agg(
            count("*").alias("n_files"),
            mode("inferred_type", deterministic=True).alias("feed_type"),
            mode("position", deterministic=True).alias("feed_position"),
        )
        .join(file_counts_df, "feed")
        .filter(col("n_files") * 2 > col("files_in_feed"))
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Compare ``file_columns`` with each feed's majority schema, adding ``feed_type`` and ``finding``.

    ``lines`` has the schema returned by ``split_into_lines``. The finding is 'agrees' or one of these
    drift categories: 'other_type', 'other_position', 'no_values', 'extra_column', 'missing_column',
    'unreadable_lines', 'empty_records' or 'empty_file'.
    """
    columns_df = materialize(file_columns(lines), "file-columns")
    feed_schema_df = materialize(_infer_majority_schema(columns_df), "feed-columns")
    expected_df = join_on(
        columns_df.select(*_FILE_KEY_COLUMNS).distinct(),
        feed_schema_df,
        ["feed"],
        right_size="small",
    )
    drift_conditions = {
        "missing_column": col("n_values").isNull(),
        "empty_file": col("file_format") == "empty",
        "unreadable_lines": col("column_name").isNull() & (col("n_values") > 0),
        "empty_records": col("column_name").isNull(),
        "extra_column": col("n_files").isNull(),
        "other_position": col("position") != col("feed_position"),
        "no_values": col("inferred_type").isNull(),
        "other_type": col("inferred_type") != col("feed_type"),
    }
    return columns_df.join(
        expected_df, [*_FILE_KEY_COLUMNS, "column_name"], "full"
    ).select(
        *columns_df.columns,
        "feed_type",
        first_matching_label(drift_conditions, otherwise="agrees").alias("finding"),
    )


def examine_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Infer schemas and detect drift for all files under ``inbox``, treating each directory as a feed."""
    return detect_schema_drift(
        read_lines(spark, inbox, recursive=True).withColumnRenamed("folder", "feed")
    )
