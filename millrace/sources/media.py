"""Read directories of images and other binary files. Empty files produce no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.dates import to_utc_timestamp_ntz
from millrace.sources.deliveries import read_with_file_metadata


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Read each file into ``file_name`` and a decoded ``image`` struct, detecting the format from its content.

    ``image`` has the fields origin, height, width, nChannels, mode and data. The four numeric fields
    are -1 if the file cannot be decoded.
    """
    return read_with_file_metadata(spark, path, "image").select("file_name", "image")


def read_binary_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read files whose names match ``pattern`` into file_name, modified_at, n_bytes and content columns.

    Non-matching files are never opened, and matching files are opened only if ``content`` is used.
    """
    return read_with_file_metadata(spark, path, "binaryFile", pattern).select(
        "file_name",
        to_utc_timestamp_ntz(col("modified")).alias("modified_at"),
        col("length").alias("n_bytes"),
        "content",
    )
