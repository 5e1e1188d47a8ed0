"""Streaming jobs for the loan change feed. Each processes all available input and returns the target table.

``source_options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from millrace.lake.table import VersionedTable
from millrace.plans.loans.book import (
    LOAN_CHANGE_RULE,
    is_repaid,
    read_with_last_change,
    filter_updates,
)
from millrace.sources.datasets import SCHEMAS
from millrace.sources.files import read_files
from millrace.streaming import streams
from millrace.streaming.totals import (
    Metric,
    AggregationSpec,
    write_running_totals,
    row_count,
)

SCHEMA = SCHEMAS["loan_changes"]


def _read_change_stream(
    spark: SparkSession, path: str, source_options: dict
) -> DataFrame:
    return streams.read_file_stream(spark, path, "parquet", SCHEMA, **source_options)


def ingest_changes(
    spark: SparkSession, inbox: str, table_path: str, checkpoint: str, **source_options
) -> DataFrame:
    """Append new Parquet files to a table, writing each input row exactly once."""
    streams.write_stream_to_parquet(
        _read_change_stream(spark, inbox, source_options), table_path, checkpoint
    )
    return read_files(spark, table_path, schema=SCHEMA)


def merge_into_book(
    spark: SparkSession, inbox: str, table_path: str, checkpoint: str, **source_options
) -> DataFrame:
    """Merge incoming changes into an existing loan book and return it with each loan's latest change."""
    loan_book = VersionedTable(spark, table_path)
    streams.merge_stream_into_table(
        _read_change_stream(spark, inbox, source_options),
        loan_book,
        LOAN_CHANGE_RULE,
        checkpoint,
    )
    return read_with_last_change(loan_book)


def keep_state_totals(
    spark: SparkSession,
    changes_table: str,
    table_path: str,
    checkpoint: str,
    **source_options,
) -> DataFrame:
    """Stream from an append-only change table and maintain running totals of deduplicated updates per state."""
    updates_df = filter_updates(
        _read_change_stream(spark, changes_table, source_options)
    ).select("change_id", "changed_at", "state_code", is_repaid().alias("is_repaid"))
    metrics = {
        "n_changes": row_count(),
        "n_repaid": row_count("is_repaid"),
        "last_changed_at": Metric(F.max, col("changed_at")),
    }
    return write_running_totals(
        streams.deduplicate_stream(updates_df),
        AggregationSpec(["state_code"], metrics),
        table_path,
        checkpoint,
    )


def keep_daily_activity(
    spark: SparkSession, inbox: str, table_path: str, checkpoint: str, **source_options
) -> DataFrame:
    """Count changes, deletes and distinct loans per change date, including late-arriving data.

    Each change is exploded into two events: the change itself and its loan's activity on that date.
    Counting deduplicated events gives exact distinct counts without collecting each day's loans into a set.
    """
    null_id = lit(None).cast("bigint")
    change_event = struct("change_id", null_id.alias("loan_id"), "is_delete")
    activity_event = struct(
        null_id.alias("change_id"), "loan_id", lit(False).alias("is_delete")
    )
    events_df = _read_change_stream(spark, inbox, source_options).select(
        col("changed_at").cast("date").alias("change_date"),
        inline(array(change_event, activity_event)),
    )
    metrics = {
        "n_changes": row_count("change_id IS NOT NULL"),
        "n_deletes": row_count("is_delete"),
        "n_loans": row_count("loan_id IS NOT NULL"),
    }
    return write_running_totals(
        streams.deduplicate_stream(events_df),
        AggregationSpec(["change_date"], metrics),
        table_path,
        checkpoint,
    )
