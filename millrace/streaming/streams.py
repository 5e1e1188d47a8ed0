"""Sources and sinks for streaming queries that use the ``availableNow`` trigger.

Each run processes all available input and then stops. The next run resumes from the checkpoint,
a directory on shared storage. Watermarks are not used because late data must never be dropped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.lake.table import VersionedTable
from millrace.lake.versions import StreamPosition
from millrace.operators.changes import MergeSpec
from millrace.settings import session_settings
from millrace.sources import filesystem
from millrace.sources.files import resolve_provider, build_read_options
from millrace.sources.schemas import Schema

log = logging.getLogger(__name__)

# By default, Spark ignores files modified more than a week before the newest file it has seen.
_FILES_OF_ANY_AGE = {"maxFileAge": "100000d"}

# State is unbounded without a watermark, so store it on disk. Tracking its row count costs an extra lookup per row.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, path: str, fmt: str, schema: Schema, **options
) -> DataFrame:
    """Stream new files from a landing directory or an append-only table.

    Pass ``maxBytesPerTrigger`` in ``options`` to split a backlog into micro-batches of that size.
    Versioned tables are rejected because their directories also contain rows superseded by later versions.
    """
    if VersionedTable(spark, path).exists():
        raise ValueError(
            f"{path} is a versioned table, whose files are not a stream of its rows"
        )
    read_options = {**_FILES_OF_ANY_AGE, **build_read_options(fmt, **options)}
    return spark.readStream.load(
        path, format=resolve_provider(fmt), schema=schema, **read_options
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, however late duplicates arrive.

    Uses an aggregation instead of ``dropDuplicates`` so that duplicates are combined map-side. Only the
    micro-batch is shuffled; earlier rows are looked up by key in Spark's state store.
    """
    first_seen = F.min("_batch_time")
    last_seen = F.max("_batch_time")
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((first_seen == last_seen).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _start_query(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _finish(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    log.info("stream %s has taken all waiting input", query.id)


def write_stream_to_parquet(stream_df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table. The file sink's metadata log provides exactly-once semantics.

    A new checkpoint is rejected if the table already has a metadata log: Spark would restart batch IDs
    at 0, treat those micro-batches as already committed, and drop their rows.
    """
    spark = stream_df.sparkSession
    if filesystem.list_names(
        spark, f"{path}/_spark_metadata"
    ) and not filesystem.list_names(spark, checkpoint):
        raise ValueError(f"the table at {path} was filled under another checkpoint")
    _finish(
        _start_query(
            stream_df.writeStream.format("parquet").option("path", path), checkpoint
        )
    )


def write_stream_in_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, StreamPosition], None],
    checkpoint: str,
) -> None:
    """Call ``write_batch`` with each micro-batch and its stream position.

    After a restart, the last micro-batch may be replayed with the same position. For stateful streams,
    ``write_batch`` must consume the entire micro-batch even on replay.
    """
    # The query ID is tied to the checkpoint and is only available once the query has started.
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, StreamPosition(query_id.result(), batch_id))

    with session_settings(stream_df.sparkSession, _STATE_ON_DISK):
        query = _start_query(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            checkpoint,
        )
    query_id.set_result(query.id)
    _finish(query)


def merge_stream_into_table(
    changes_df: DataFrame, table: VersionedTable, rule: MergeSpec, checkpoint: str
) -> None:
    """Merge a stream of changes into ``table``, committing one version per micro-batch."""

    def merge_batch(batch_df: DataFrame, position: StreamPosition) -> None:
        if not table.version().has_taken(position):
            table.merge(batch_df, rule, position)

    write_stream_in_batches(changes_df, merge_batch, checkpoint)
