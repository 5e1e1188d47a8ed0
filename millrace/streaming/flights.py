"""Streaming jobs for incoming flight files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.plans.flights.terms import ROUTE_COLUMNS, is_delayed
from millrace.sources.datasets import SCHEMAS
from millrace.streaming.streams import read_file_stream
from millrace.streaming.totals import (
    Metric,
    AggregationSpec,
    write_running_totals,
    row_count,
)


def keep_route_totals(
    spark: SparkSession, inbox: str, table_path: str, checkpoint: str, **csv_options
) -> DataFrame:
    """Update the running totals per route from new flight CSV files and return the updated totals."""
    metrics = {
        "n_flights": row_count(),
        "n_delayed": row_count(is_delayed()),
        "total_delays": Metric(F.sum, col("delay")),
        "max_delay": Metric(F.max, col("delay")),
    }
    flights_df = read_file_stream(
        spark, inbox, "csv", SCHEMAS["flights"], **csv_options
    )
    return write_running_totals(
        flights_df.select(*ROUTE_COLUMNS, "delay"),
        AggregationSpec(ROUTE_COLUMNS, metrics),
        table_path,
        checkpoint,
    )
