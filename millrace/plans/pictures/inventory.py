"""Image metadata and file metadata for an image directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from millrace.sources.media import read_binary_files, read_images


def picture_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's height, width, channel count and OpenCV pixel mode; all are -1 for non-image files."""
    return read_images(spark, folder).select(
        "file_name",
        "image.height",
        "image.width",
        col("image.nChannels").alias("n_channels"),
        col("image.mode").alias("pixel_mode"),
    )


def file_checksums(
    spark: SparkSession, folder: str, pattern: str = "*.jpg"
) -> DataFrame:
    """Return the UTC modification time, size and SHA-256 of each file whose name matches ``pattern``."""
    return read_binary_files(spark, folder, pattern).select(
        "file_name",
        "modified_at",
        "n_bytes",
        sha2("content", 256).alias("content_sha256"),
    )
