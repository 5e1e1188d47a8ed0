"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import io
import math
import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from millrace.sources import filesystem
from millrace.sources.datasets import SCHEMAS, dataset_path


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the datasets in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the DuckDB query's columns and rows, ignoring row order and small float differences."""
    columns, rows = run_sql(data_dir, statement)
    assert df.columns == columns
    actual = to_multiset(df)
    expected = to_multiset(rows)
    unexpected, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    assert len(unexpected) == len(missing), (unexpected[:5], missing[:5])
    for actual_row, expected_row in zip(unexpected, missing):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_version(number: int, after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after version ``number`` is published, and assert that the block raises it."""
    original_publish = filesystem.publish_once

    def publish_with_failure(
        spark: SparkSession, directory: str, *content: str
    ) -> bool:
        if not directory.endswith(f"/_versions/{number}"):
            return original_publish(spark, directory, *content)
        if after_publishing:
            original_publish(spark, directory, *content)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(filesystem, "publish_once", publish_with_failure)
        yield


def write_folder(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write ``files`` to ``directory`` byte for byte and return the directory path."""
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_folder_contents(directory: Path) -> dict[Path, bytes]:
    """Recursively read every file in ``directory`` and return the contents keyed by path."""
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def png(width: int, height: int, channels: int) -> bytes:
    """Build a solid-color 8-bit PNG with 1 (grayscale), 3 (RGB) or 4 (RGBA) channels."""

    def pack_chunk(tag: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + tag
            + data
            + struct.pack(">I", zlib.crc32(tag + data))
        )

    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    pixels = zlib.compress((b"\0" + b"\x80" * width * channels) * height)
    return (
        b"\x89PNG\r\n\x1a\n"
        + pack_chunk(b"IHDR", header)
        + pack_chunk(b"IDAT", pixels)
        + pack_chunk(b"IEND", b"")
    )
