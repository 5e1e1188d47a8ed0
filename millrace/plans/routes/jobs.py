"""Jobs that ingest route summaries, expose them to SQL and republish them.

Output directories are fully overwritten, so reruns are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.operators.joins import join_on
from millrace.operators.reuse import reused
from millrace.scratch import materialize
from millrace.sources import feeds, filesystem
from millrace.sources.catalog import create_file_view, replace_table
from millrace.sources.datasets import SCHEMAS
from millrace.sources.files import read_files, write_files

SCHEMA = SCHEMAS["route_summaries"]

# Schema of the incoming JSON summaries.
JSON_SCHEMA = "DEST_COUNTRY_NAME STRING, ORIGIN_COUNTRY_NAME STRING, count BIGINT"


def _overwrite_directory(df: DataFrame, path: str, fmt: str, **options) -> DataFrame:
    write_files(df, path, fmt, mode="overwrite", **options)
    return read_files(df.sparkSession, path, fmt, df.schema)


def republish(spark: SparkSession, source: str, target: str, fmt: str) -> DataFrame:
    """Copy Parquet, ORC or Avro files to ``target`` with Snappy compression and return the written rows.

    The files are read through the temporary view ``route_summaries_<fmt>``, using their embedded schema.
    """
    filesystem.require_disjoint_paths(spark, source, target)
    summaries = create_file_view(spark, f"route_summaries_{fmt}", source, fmt)
    return _overwrite_directory(summaries, target, fmt, compression="snappy")


def republish_with_table(
    spark: SparkSession, source: str, target: str, table: str
) -> DataFrame:
    """Republish Parquet files to a directory and a managed table, and return the table."""
    return replace_table(republish(spark, source, target, "parquet"), table)


def read_avro(spark: SparkSession, source: str) -> DataFrame:
    """Read Avro container files using their embedded schema. Fail on any non-Avro file."""
    return read_files(spark, source, "avro")


def republish_json(
    spark: SparkSession, inbox: str, target: str, quarantine: str
) -> DataFrame:
    """Republish valid JSON lines as Snappy-compressed JSON and return the written rows.

    Malformed lines are quarantined as Parquet with their file name. The temporary view
    ``route_summaries_json`` exposes the input files in PERMISSIVE mode.
    """
    filesystem.require_disjoint_paths(spark, inbox, target, quarantine)
    create_file_view(
        spark, "route_summaries_json", inbox, "json", JSON_SCHEMA, mode="PERMISSIVE"
    )
    with reused(
        feeds.read_json_feed(spark, inbox, JSON_SCHEMA), StorageLevel.DISK_ONLY
    ) as lines:
        write_files(feeds.get_malformed_lines(lines), quarantine, mode="overwrite")
        valid_lines = feeds.get_valid_lines(lines).toDF(
            "file_name", "dest_country_name", "origin_country_name", "flight_count"
        )
        return _overwrite_directory(valid_lines, target, "json", compression="snappy")


def read_csv_strictly(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV summaries. Any malformed line fails the query with an error that names its file."""
    return feeds.fail_on_malformed_line(feeds.read_csv_feed(spark, path, SCHEMA))


@dataclass(frozen=True)
class CsvIngestResult:
    """The rows written from accepted files and the names of rejected files."""

    accepted_rows: DataFrame
    refused_files: DataFrame

    def receipt(self) -> DataFrame:
        """Return all accepted rows, plus one row with null data columns per rejected file."""
        accepted = self.accepted_rows.withColumn("accepted", lit(True))
        rejected = self.refused_files.withColumn("accepted", lit(False))
        return rejected.unionByName(accepted, allowMissingColumns=True)


def republish_csv(spark: SparkSession, inbox: str, target: str) -> CsvIngestResult:
    """Republish CSV files with no malformed lines and create the view ``route_summaries_csv`` over the output.

    The first pass finds the files to reject and the second copies the rest, so a file's rows never
    have to be collected in a single task.
    """
    filesystem.require_disjoint_paths(spark, inbox, target)
    lines = feeds.read_csv_feed(spark, inbox, SCHEMA)
    rejected_files = materialize(
        feeds.get_malformed_lines(lines).select("file_name").distinct(), "refused-files"
    )
    accepted_df = join_on(
        lines.drop("bad_line"),
        rejected_files,
        ["file_name"],
        "left_anti",
        right_size="small",
    )
    written_df = _overwrite_directory(accepted_df, target, "csv")
    create_file_view(spark, "route_summaries_csv", target, "csv", inferSchema=True)
    return CsvIngestResult(written_df, rejected_files)
