"""Temperature reports over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.temperatures import reports
from millrace.sources.datasets import load


def temperature_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each series to Fahrenheit."""
    return reports.convert_to_fahrenheit(load(spark, data_dir, "temperatures"))


def temperature_high_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings above 38 degrees Celsius in each series."""
    return reports.filter_high_readings(load(spark, data_dir, "temperatures"))


def temperature_threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each series contains a reading of exactly 38 degrees Celsius."""
    return reports.flag_threshold_readings(load(spark, data_dir, "temperatures"))


def temperature_mean_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and mean Fahrenheit temperature of each series."""
    return reports.compute_mean_fahrenheit(load(spark, data_dir, "temperatures"))


def temperature_single_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each series into one row per reading."""
    return reports.explode_readings(load(spark, data_dir, "temperatures"))
