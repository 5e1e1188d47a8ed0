"""Context managers for temporarily caching a DataFrame that is used by multiple actions.

Cached data retains its lineage, so Spark recomputes the missing partitions if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from millrace.sources.catalog import drop_view, create_temp_view, quote_identifier


@contextmanager
def reused(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Eagerly persist ``df`` and unpersist it on exit, even if the block raises.

    The default storage level caches in memory and spills to disk.
    """
    cached_df = df.persist(level)
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def cached_view(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``reused``, but expose the cached data to SQL as the temp view ``name``, dropped on exit."""
    spark = df.sparkSession
    create_temp_view(df, name)
    try:
        spark.sql(f"CACHE TABLE {quote_identifier(name)}")
        yield spark.table(quote_identifier(name))
    finally:
        spark.sql(f"UNCACHE TABLE IF EXISTS {quote_identifier(name)}")
        drop_view(spark, name)
