"""Route summary reports and jobs over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.routes import jobs, reports
from millrace.scratch import scratch_path
from millrace.sources.catalog import create_scratch_database
from millrace.sources.datasets import dataset_path, load


def route_summary_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the summaries as compressed Parquet files and a managed table, and return the table."""
    table = f"{create_scratch_database(spark, 'routes')}.route_summaries"
    source = dataset_path(data_dir, "route_summaries")
    return jobs.republish_with_table(
        spark, source, scratch_path(spark, "route-summaries"), table
    )


def country_traffic_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound, outbound and domestic flight totals for each country."""
    return reports.compute_traffic_balance(load(spark, data_dir, "route_summaries"))
