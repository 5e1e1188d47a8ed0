"""Entry points that run the feed reports against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.feeds.inference import detect_schema_drift, split_into_lines
from millrace.sources.datasets import load


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema and report drift from its feed's majority schema."""
    return detect_schema_drift(split_into_lines(load(spark, data_dir, "feed_files")))
