"""Helpers for passing a task's rows to NumPy code in chunks of bounded byte size.

A task's working memory therefore scales with the chunk size, or the largest single value if that is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.settings import set_defaults

CHUNK_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 16


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to just under four chunks, unless the session already sets a limit.

    By default a batch of texts takes tens of megabytes, held off-heap by both the JVM and the Python
    worker. The setting is not restored, because Spark reads it only at execution time.
    """
    set_defaults(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(int(3.75 * CHUNK_BYTES))},
    )


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges totaling at most ``max_size``. An oversized row gets its own range."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield start, stop
        start = stop


def _split_ranges_by_bytes(
    values: pa.Array, max_bytes: int
) -> Iterator[tuple[int, int]]:
    return split_ranges_by_size(
        pc.binary_length(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        max_bytes,
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` of the string or binary ``column``."""
    for batch in batches:
        for start, stop in _split_ranges_by_bytes(batch[column], max_bytes):
            yield batch[start:stop]


def sanitize_utf8(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD so Python can decode the column."""
    return make_valid_utf8(column)


def make_text_udf(
    func: Callable[[list[str]], Sequence], schema: str, max_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that maps a text column to a struct with the given DDL ``schema``.

    ``func`` receives a chunk of texts, with nulls as empty strings, and returns one array per field.
    Each task has its own copy of ``func``, so it can safely keep a cache.
    """
    configure_arrow_batch_size(SparkSession.active())
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in _split_ranges_by_bytes(batch, max_bytes):
                arrays = func(batch[start:stop].fill_null("").to_pylist())
                yield pa.StructArray.from_arrays(arrays, return_type.names).cast(
                    arrow_type
                )

    text_udf = arrow_udf(process_batches, return_type)
    return lambda column: text_udf(sanitize_utf8(column))


def make_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow array whose list ``i`` holds the structs from ``offsets[i]`` up to ``offsets[i + 1]``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
