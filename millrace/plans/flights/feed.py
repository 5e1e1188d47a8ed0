"""Ingestion and data quality jobs for external flight CSV files, which may be malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from millrace.functions.text import parse_integer, strip
from millrace.operators.quality import LoadResult, load_with_quarantine
from millrace.sources.datasets import SCHEMAS
from millrace.sources.feeds import read_csv_as_text, read_csv_feed
from millrace.sources.schemas import to_struct_type


def ingest(
    spark: SparkSession, inbox: str, target: str, mode: str = "errorifexists"
) -> LoadResult:
    """Load records that match the flight schema and quarantine the rest with their raw text and file name."""
    raw_df = read_csv_feed(spark, inbox, SCHEMAS["flights"])
    return load_with_quarantine(raw_df, col("bad_line").isNull(), target, mode)


def delay_quality(spark: SparkSession, inbox: str) -> DataFrame:
    """Read CSVs as strings and report each origin's row count, unparseable delays, late flights and max delay.

    Delays are parsed as integers before comparison, because "9" sorts after "100" as a string.
    """
    raw_df = read_csv_as_text(spark, inbox, to_struct_type(SCHEMAS["flights"]).names)
    minutes = col("minutes")
    return (
        raw_df.withColumn("minutes", parse_integer(strip(col("delay"))))
        .groupBy("origin")
        .agg(
            count("*").alias("n_lines"),
            (count("delay") - count(minutes)).alias("n_bad_delays"),
            count_if(minutes > 0).alias("n_late"),
            F.max(minutes).alias("max_delay"),
        )
    )
