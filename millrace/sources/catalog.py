"""Catalog helpers for databases, managed and external tables, and views.

Tables are addressed by qualified name; nothing here changes the session's current database.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.scratch import register_cleanup, scratch_path
from millrace.sources import filesystem
from millrace.sources.files import resolve_provider, build_read_options
from millrace.sources.inline import create_dataframe
from millrace.sources.schemas import Schema, to_struct_type


class TableExistsError(ValueError):
    """Raised when creating a table whose name is already in use."""


class BucketSpec(NamedTuple):
    """A bucketing layout that avoids shuffling the table in joins on ``key``. A hot key causes bucket skew."""

    key: str
    number: int


def quote_identifier(name: str) -> str:
    """Quote an optionally qualified identifier for use in a SQL statement."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse.

    Without a metastore, table metadata is not persisted but data files remain, which would block new
    tables with the same names. If the directory is not empty, a unique subdirectory is used instead.
    """
    if spark.catalog.databaseExists(quote_identifier(name)):
        return
    database_dir = filesystem.qualify_path(
        spark, location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.db"
    )
    if filesystem.list_names(spark, database_dir):
        database_dir = f"{database_dir}/{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {_quote_string_literal(database_dir)}"
    )


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database in the shared scratch directory and return its name."""
    name = f"{label}_{uuid.uuid4().hex}"
    create_database(spark, name, scratch_path(spark, label))
    register_cleanup(
        lambda: spark.sql(f"DROP DATABASE IF EXISTS {quote_identifier(name)} CASCADE")
    )
    return name


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists. Spark deletes the data files of managed tables but not external tables."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(name)}")


def create_managed_table(
    spark: SparkSession, name: str, schema: Schema, buckets: BucketSpec | None = None
) -> DataFrame:
    """Create an empty managed Parquet table."""
    bucket_clause = (
        f"CLUSTERED BY ({quote_identifier(buckets.key)}) INTO {buckets.number:d} BUCKETS"
        if buckets
        else ""
    )
    spark.sql(
        f"CREATE TABLE {quote_identifier(name)} ({to_struct_type(schema).toNullable().toDDL()}) USING parquet {bucket_clause}"
    )
    return spark.table(quote_identifier(name))


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(quote_identifier(name)):
        return None
    table = spark.catalog.getTable(quote_identifier(name))
    if table.isTemporary:
        raise ValueError(
            f"a view hides the table {name}; qualify the name with its database"
        )
    return table.tableType


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raise for a managed table, since dropping it would delete its files."""
    if _get_table_type(spark, name) == "MANAGED":
        raise ValueError(f"{name} is a managed table")
    drop_table(spark, name)


def require_table_absent(spark: SparkSession, name: str) -> None:
    """Raise ``TableExistsError`` if the table already exists."""
    if _get_table_type(spark, name):
        raise TableExistsError(f"the table {name} exists already")


def _write_staging_table(
    df: DataFrame, name: str, buckets: BucketSpec | None, schema: Schema | None
) -> str:
    """Write ``df`` to a uniquely named staging table in the same database as ``name``. Drop it on failure."""
    spark = df.sparkSession
    staging_table = f"{name}_draft_{uuid.uuid4().hex[:12]}"
    if database := name.rpartition(".")[0]:
        create_database(spark, database)
    if buckets:
        # Repartition by the bucket key; otherwise every task would write a file for every bucket.
        df = df.repartition(buckets.number, buckets.key)
    try:
        if buckets or schema:
            create_managed_table(spark, staging_table, schema or df.schema, buckets)
            df.write.insertInto(quote_identifier(staging_table))
        else:
            df.write.saveAsTable(quote_identifier(staging_table), format="parquet")
    except BaseException:
        drop_table(spark, staging_table)
        raise
    return staging_table


def _rename_table(spark: SparkSession, staging_table: str, name: str) -> DataFrame:
    spark.sql(
        f"ALTER TABLE {quote_identifier(staging_table)} RENAME TO {quote_identifier(name)}"
    )
    return spark.table(quote_identifier(name))


def save_table(
    df: DataFrame,
    name: str,
    buckets: BucketSpec | None = None,
    schema: Schema | None = None,
) -> DataFrame:
    """Save ``df`` as a managed Parquet table and return it. Raise ``TableExistsError`` if it already exists.

    Rows are written to a staging table that is then renamed, so a partial table is never visible. If
    ``schema`` is given, the table is created with it before the insert. The database is created if needed.
    """
    require_table_absent(df.sparkSession, name)
    return _rename_table(
        df.sparkSession, _write_staging_table(df, name, buckets, schema), name
    )


def replace_table(
    df: DataFrame,
    name: str,
    buckets: BucketSpec | None = None,
    schema: Schema | None = None,
) -> DataFrame:
    """Save ``df`` like ``save_table``, but drop any existing table once the staging write completes.

    A failed load therefore leaves the existing table intact, and ``df`` may be derived from that table.
    """
    spark = df.sparkSession
    exists = _get_table_type(spark, name) is not None
    staging_table = _write_staging_table(df, name, buckets, schema)
    if exists:
        drop_table(spark, name)
    return _rename_table(spark, staging_table, name)


def create_external_table(
    spark: SparkSession, name: str, path: str, fmt: str, schema: Schema, **options
) -> DataFrame:
    """Create an external table over existing files.

    The path is made absolute first, since the catalog resolves relative paths against the database location.
    """
    return spark.catalog.createTable(
        quote_identifier(name),
        path=filesystem.qualify_path(spark, path),
        source=resolve_provider(fmt),
        schema=to_struct_type(schema),
        **build_read_options(fmt, **options),
    )


def save_external_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save ``df`` as an external Parquet table at a new path, and return the table.

    An existing path is rejected because Spark would silently overwrite a file there.
    """
    spark = df.sparkSession
    filesystem.require_absent(spark, path)
    df.write.saveAsTable(
        quote_identifier(name),
        format="parquet",
        path=filesystem.qualify_path(spark, path),
    )
    return spark.table(quote_identifier(name))


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """List the columns and table type of every table in a database and of the session's temporary views."""
    column_rows = []
    for table in spark.catalog.listTables(quote_identifier(database)):
        name = table.name if table.isTemporary else f"{database}.{table.name}"
        for position, column in enumerate(
            spark.catalog.listColumns(quote_identifier(name)), start=1
        ):
            column_rows.append(
                (
                    table.name,
                    table.tableType.lower(),
                    position,
                    column.name,
                    column.dataType,
                )
            )
    schema = "table_name STRING, table_kind STRING, position INT, column_name STRING, data_type STRING"
    return create_dataframe(spark, column_rows, schema)


def create_temp_view(df: DataFrame, name: str, is_global: bool = False) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return it as a DataFrame. No data is copied.

    A global view is registered in the global temporary database and is visible to all sessions.
    """
    spark = df.sparkSession
    if not is_global:
        df.createOrReplaceTempView(quote_identifier(name))
        return spark.table(quote_identifier(name))
    df.createOrReplaceGlobalTempView(quote_identifier(name))
    return spark.table(
        quote_identifier(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}")
    )


def create_file_view(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str,
    schema: Schema | None = None,
    **options,
) -> DataFrame:
    """Create or replace a temporary view directly over files and return it as a DataFrame."""
    columns_ddl = f"({to_struct_type(schema).toDDL()})" if schema else ""
    read_options = build_read_options(
        fmt, **options, path=filesystem.qualify_path(spark, path)
    )
    options_sql = ", ".join(
        f"{_quote_string_literal(key)} {_quote_string_literal(value)}"
        for key, value in read_options.items()
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} {columns_ddl} USING {resolve_provider(fmt)} OPTIONS ({options_sql})"
    )
    return spark.table(quote_identifier(name))


def drop_view(spark: SparkSession, name: str, is_global: bool = False) -> bool:
    """Drop a temporary view and return whether it existed."""
    drop = spark.catalog.dropGlobalTempView if is_global else spark.catalog.dropTempView
    return drop(name)
