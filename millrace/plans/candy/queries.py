"""Entry points that run the candy reports against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.candy import reports
from millrace.sources.datasets import load


def candy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candy totals by state and color, for all states and for CA."""
    return reports.compute_candy_totals(
        load(spark, data_dir, "candy_counts")
    ).combined()


def candy_state_color_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candy totals for every state and color, filling missing combinations with zero."""
    return reports.build_state_color_grid(load(spark, data_dir, "candy_counts"))
