"""Read and write directories of Parquet, ORC, Avro, JSON and CSV files."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from millrace.sources import filesystem
from millrace.sources.schemas import (
    Schema,
    SchemaMismatchError,
    to_struct_type,
    to_string_schema,
)

# Spark ships its Avro format, but only an optional package registers the short name.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}

# RFC 4180: a header line, quotes escaped by doubling, and whitespace preserved in values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# By default, the CSV and JSON writers truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# With column pruning enabled, the CSV reader does not detect lines with too few or too many fields.
_READ_DEFAULTS = {
    "csv": {**_CSV_DIALECT, "mode": "FAILFAST", "columnPruning": "false"},
    "json": {"mode": "FAILFAST"},
}
_WRITE_DEFAULTS = {
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_FORMAT_OPTIONS},
    "json": _TIMESTAMP_FORMAT_OPTIONS,
}


def resolve_provider(fmt: str) -> str:
    """Return the data source provider name for ``fmt``. Spark fails on use if the provider is not installed."""
    return _PROVIDERS.get(fmt, fmt)


def build_read_options(fmt: str, **options) -> dict[str, str]:
    """Return the default reader options for ``fmt``, overridden by ``options``."""
    return {
        **_READ_DEFAULTS.get(fmt, {}),
        **{name: str(value) for name, value in options.items()},
    }


def read_files(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: Schema | None = None,
    **options,
) -> DataFrame:
    """Read a file or directory, passing ``options`` to Spark's reader.

    Without a schema, CSV columns are named from the header and read as strings. A malformed CSV or JSON
    record fails the read; ``mode="PERMISSIVE"`` sets its invalid values to null instead. CSV with line
    breaks inside values requires ``multiLine=True``, which limits parallelism to one task per file.
    """
    return spark.read.load(
        path,
        format=resolve_provider(fmt),
        schema=schema,
        **build_read_options(fmt, **options),
    )


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: Schema, **options
) -> DataFrame:
    """Read CSV, applying ``schema`` by position and rejecting a header with a schema column in the wrong position.

    Header names may differ from the schema's. If the header names all columns, it must be the same in every file.
    """
    struct_type = to_struct_type(schema)
    raw_df = read_files(
        spark,
        path,
        "csv",
        to_string_schema(struct_type),
        **{**options, "header": False, "mode": "PERMISSIVE"},
    )
    header = [name or "" for name in raw_df.first() or ()]
    schema_names, header_names = (
        [name.strip().lower().replace("_", "") for name in names]
        for names in (struct_type.names, header)
    )
    if misplaced := [
        name
        for name, expected in zip(header_names, schema_names)
        if name != expected and name in schema_names
    ]:
        raise SchemaMismatchError(
            f"the header in {path} has {misplaced} out of place; expected {struct_type.names}"
        )
    if len(set(header_names) - {""}) < len(struct_type):
        return read_files(spark, path, "csv", struct_type, **options)
    header_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(header, struct_type)]
    )
    return read_files(
        spark, path, "csv", header_schema, **{"enforceSchema": False, **options}
    ).toDF(*struct_type.names)


def read_csv_infer_schema(
    spark: SparkSession, path: str, keep_as_text: Collection[str] = (), **options
) -> DataFrame:
    """Read CSV with column names from the header and inferred types, which requires an extra pass.

    Columns in ``keep_as_text`` are read as strings even if they look numeric, preserving leading
    zeros in codes.
    """
    inferred_schema = read_files(spark, path, "csv", inferSchema=True, **options).schema
    fields = [
        StructField(f.name, StringType()) if f.name in keep_as_text else f
        for f in inferred_schema
    ]
    return read_files(spark, path, "csv", StructType(fields), **options)


def write_files(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write ``df`` to a directory, passing ``mode`` and ``options`` to Spark's writer.

    By default, an existing path raises an error and is left unchanged. Even ``mode="overwrite"`` rejects
    a path that is a regular file or overlaps the inputs of ``df``.
    """
    if mode.lower() == "overwrite":
        filesystem.require_not_a_file(df.sparkSession, path)
        filesystem.require_no_input_overlap(
            df.sparkSession, filesystem.get_input_roots(df), path
        )
    df.write.save(
        path,
        format=resolve_provider(fmt),
        mode=mode,
        partitionBy=list(partition_by) or None,
        **{**_WRITE_DEFAULTS.get(fmt, {}), **options},
    )
