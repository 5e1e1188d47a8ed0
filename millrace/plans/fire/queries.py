"""Entry points that run the fire-call reports and jobs against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.quality import profile_columns
from millrace.plans.fire import jobs, model, reports
from millrace.scratch import scratch_path
from millrace.sources.datasets import load


def fire_calls_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all standard reports and return the summary statistics."""
    calls = load(spark, data_dir, "fire_calls")
    return jobs.publish_reports(calls, scratch_path(spark, "fire-reports"))["summary"]


def fire_non_medical_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispatches that were not for a medical incident."""
    return reports.non_medical_calls(load(spark, data_dir, "fire_calls"))


def fire_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct call types."""
    return reports.call_types(load(spark, data_dir, "fire_calls"))


def fire_slow_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatches with a response delay of more than five minutes."""
    return reports.slow_responses(load(spark, data_dir, "fire_calls"))


def fire_call_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dispatch's date strings into timestamps."""
    return reports.timestamps(load(spark, data_dir, "fire_calls"))


def fire_call_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct call years."""
    return reports.call_years(load(spark, data_dir, "fire_calls"))


def fire_top_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent call types."""
    return reports.top_call_types(load(spark, data_dir, "fire_calls"))


def fire_slowest_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three neighborhoods by slow response count for each year."""
    return reports.rank_slowest_neighborhoods(load(spark, data_dir, "fire_calls"))


def fire_call_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per call with its units, first response delay and time cleared."""
    return reports.aggregate_by_call(load(spark, data_dir, "fire_calls"))


def fire_calls_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in each column of the dispatch data."""
    return profile_columns(load(spark, data_dir, "fire_calls"))


def fire_calls_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record for each dispatch and return its key, record count and ordering columns."""
    load_result = jobs.write_latest_records(
        load(spark, data_dir, "fire_calls"), scratch_path(spark, "dispatches")
    )
    return load_result.loaded.select(
        "row_id", "n_copies", "available_at", "delay", "call_final_disposition"
    )


def fire_calls_partition_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dispatches partitioned by year, delete recent duplicates, and return the remaining rows."""
    path = scratch_path(spark, "calls-by-year")
    jobs.write_partitioned_by_year(load(spark, data_dir, "fire_calls"), path)
    remaining_df = jobs.delete_double_entries(spark, path)
    return remaining_df.select(
        "call_year", "call_number", "unit_id", "call_date", "call_final_disposition"
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct call addresses in each neighborhood."""
    return reports.estimate_addresses_by_neighborhood(
        load(spark, data_dir, "fire_calls")
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that account for more than 0.2% of dispatches."""
    return reports.find_frequent_addresses(load(spark, data_dir, "fire_calls"))


def fire_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted response delays from 2021 onward, training on earlier years."""
    return model.predict_response_delays(load(spark, data_dir, "fire_calls"))
