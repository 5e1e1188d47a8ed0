"""Column expressions and config helpers shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import from_json, lit, struct, xxhash64


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal. It is sent to the JVM as one string, which is fast even for large arrays."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


def document_key() -> Column:
    """Return a non-null key that is cheap to shuffle and distinguishes documents with null or duplicate ids."""
    return struct(xxhash64("doc_id").alias("of_id"), xxhash64("text").alias("of_text"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
