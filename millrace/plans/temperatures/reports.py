"""Reports on temperature series. All are row-level transformations, so none requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, exists, posexplode, transform

from millrace.functions.arrays import whole_mean
from millrace.functions.numbers import integer_divide

THRESHOLD_CELSIUS = 38


def to_fahrenheit(celsius: Column) -> Column:
    """Convert Celsius to integer Fahrenheit, truncating the scaled value toward zero before adding 32."""
    return integer_divide(celsius.cast("bigint") * 9, 5) + 32


def convert_to_fahrenheit(series: DataFrame) -> DataFrame:
    """Return each series in both Celsius and Fahrenheit."""
    return series.select(
        "series_id", "celsius", transform("celsius", to_fahrenheit).alias("fahrenheit")
    )


def filter_high_readings(
    series: DataFrame, threshold: int = THRESHOLD_CELSIUS
) -> DataFrame:
    """Filter each series to the readings above ``threshold``, preserving their order."""
    return series.select(
        "series_id",
        F.filter("celsius", lambda reading: reading > threshold).alias("high"),
    )


def flag_threshold_readings(
    series: DataFrame, threshold: int = THRESHOLD_CELSIUS
) -> DataFrame:
    """Flag whether each series contains ``threshold``; null if there is no match and any reading is null."""
    return series.select(
        "series_id",
        exists("celsius", lambda reading: reading == threshold).alias("threshold"),
    )


def compute_mean_fahrenheit(series: DataFrame) -> DataFrame:
    """Return the length of each series and its integer mean converted to Fahrenheit."""
    return series.select(
        "series_id",
        array_size("celsius").alias("n_readings"),
        to_fahrenheit(whole_mean(col("celsius"))).alias("avg_fahrenheit"),
    )


def explode_readings(series: DataFrame) -> DataFrame:
    """Explode each series into one row per reading, with its 1-based position."""
    readings = series.select(
        "series_id", posexplode("celsius").alias("position", "reading")
    )
    return readings.select(
        "series_id", (col("position") + 1).alias("reading_no"), "reading"
    )
