"""Session configuration defaults for individual steps. User settings always take precedence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_config_lock = RLock()


def set_defaults(spark: SparkSession, values: Mapping[str, str]) -> list[str]:
    """Apply the settings in ``values`` that are not already set, and return their keys."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    return unset_keys


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply ``set_defaults`` for the duration of the block. A lock serializes concurrent callers."""
    with _config_lock:
        applied_keys = set_defaults(spark, values)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
