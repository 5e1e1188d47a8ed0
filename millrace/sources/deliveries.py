"""Read all files in an input directory, including those with names that Spark does not support.

Spark's readers skip files whose names start with ``_`` or ``.``, such as a camera's
``_DSC0001.jpg``, and cannot open files whose names contain a colon. Executors copy these files to the
scratch directory under safe names. The copies are read normally and mapped back to their original
names. Marker files created by Hadoop's writers are not input data and are ignored.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, left, length, timestamp_millis

from millrace.functions.text import percent_decode
from millrace.scratch import scratch_path
from millrace.sources import filesystem
from millrace.sources.inline import create_dataframe

_UNSUPPORTED_NAME_GLOB = "{[_.]*,*:*}"
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_metadata|_common_metadata|\..*\.crc|.*\._COPYING_"
)
# Spark treats these names as partition names, so it reads the files despite the leading underscore.
_PARTITION_LIKE_PATTERN = re.compile(r"_[^:]*=[^:]*")


def _copy_with_safe_names(
    spark: SparkSession, files: Sequence[filesystem.ListedFile], staging_dir: str
) -> DataFrame:
    """Copy ``files`` on the executors and return each file's folder, name, modification time and ``copy_name``."""

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            paths = (
                f"{file['folder']}/{file['file_name']}",
                f"{staging_dir}/{file['copy_name']}",
            )
            (src_fs, src_path), (dst_fs, dst_path) = (
                FileSystem.from_uri(quote(path, safe="/:@")) for path in paths
            )
            dst_fs.create_dir(dst_path.rpartition("/")[0])
            with src_fs.open_input_file(
                src_path
            ) as src_file, dst_fs.open_output_stream(dst_path, None) as dst_file:
                shutil.copyfileobj(src_file, dst_file)
        yield from ()

    # Preserve the file extension, which Spark uses to detect the compression codec.
    extensions = (re.search(r"\.\w{1,8}\Z|\Z", file.name)[0] for file in files)
    rows = [
        (*file, f"{index}{extension}")
        for index, (file, extension) in enumerate(zip(files, extensions))
    ]
    listing_df = create_dataframe(
        spark,
        rows,
        "folder STRING, file_name STRING, modified_ms BIGINT, copy_name STRING",
    )
    listing_df.mapInArrow(copy_files, "copy_name STRING").write.format("noop").mode(
        "append"
    ).save()
    return listing_df.withColumn("modified", timestamp_millis("modified_ms"))


def read_with_file_metadata(
    spark: SparkSession,
    path: str,
    fmt: str,
    pattern: str = "*",
    recursive: bool = False,
) -> DataFrame:
    """Read all files matching ``pattern``, adding ``folder``, ``file_name`` and ``modified`` columns.

    ``split_start`` is the byte offset of the file split that a row was read from. Rows from the same
    split stay contiguous and in order.
    """
    file_name = percent_decode(col("_metadata.file_name"))
    split_start = col("_metadata.file_block_start")
    file_path = col("_metadata.file_path")
    df = spark.read.load(
        path, fmt, pathGlobFilter=pattern, recursiveFileLookup=recursive
    ).filter(~file_name.contains(":"))
    df = df.withColumns(
        {
            "folder": percent_decode(
                left(file_path, length(file_path) - length("_metadata.file_name") - 1)
            ),
            "file_name": file_name,
            "modified": col("_metadata.file_modification_time"),
            "split_start": split_start,
        }
    )
    unsupported_files = [
        file
        for file in filesystem.find_files(
            spark, path, [_UNSUPPORTED_NAME_GLOB, pattern], recursive
        )
        if not _MARKER_FILE_PATTERN.fullmatch(file.name)
        and not _PARTITION_LIKE_PATTERN.fullmatch(file.name)
    ]
    if not unsupported_files:
        return df
    staging_dir = filesystem.qualify_path(spark, scratch_path(spark, "renamed"))
    listing_df = _copy_with_safe_names(spark, unsupported_files, staging_dir)
    staged_df = spark.read.load(staging_dir, fmt).withColumns(
        {"copy_name": file_name, "split_start": split_start}
    )
    # The listing was built in memory on the driver, so it is small enough to broadcast.
    staged_df = staged_df.join(broadcast(listing_df), "copy_name").drop(
        "copy_name", "modified_ms"
    )
    return df.unionByName(staged_df, allowMissingColumns=True)
