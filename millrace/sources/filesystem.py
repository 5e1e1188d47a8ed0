"""Path validation and I/O for small metadata files, on any file system available to the session.

This is the only module that calls the Hadoop FileSystem API. It never handles row data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import permutations
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_temporary_paths: set[str] = set()


class ListedFile(NamedTuple):
    """A file's parent directory, name and modification time in epoch milliseconds."""

    folder: str
    name: str
    modified_ms: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def decode_uri(uri: str) -> str:
    """Decode ``uri`` to a path. Spark reports percent-encoded locations but expects unencoded paths as input."""
    return unquote(uri)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_files(
    spark: SparkSession, path: str, patterns: Sequence[str], recursive: bool
) -> Iterator[ListedFile]:
    """Yield the files at ``path``, which may be a glob, whose names match all the glob ``patterns``.

    The first pattern is applied in the JVM, so it should be the most selective. Subdirectories
    whose names start with ``_`` or ``.`` contain uncommitted output and are skipped.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    first_filter, *other_filters = map(
        spark._jvm.org.apache.hadoop.fs.GlobFilter, patterns
    )
    pending_paths = (
        [hadoop_path]
        if fs.exists(hadoop_path)
        else [x.getPath() for x in fs.globStatus(hadoop_path) or ()]
    )
    while pending_paths:
        hadoop_path = pending_paths.pop()
        for status in fs.listStatus(hadoop_path, first_filter):
            file_path = status.getPath()
            if status.isFile() and all(
                glob_filter.accept(file_path) for glob_filter in other_filters
            ):
                yield ListedFile(
                    file_path.getParent().toString(),
                    file_path.getName(),
                    status.getModificationTime(),
                )
        if recursive:
            subdirs = (
                status.getPath()
                for status in fs.listStatus(hadoop_path)
                if status.isDirectory()
            )
            pending_paths += [
                subdir
                for subdir in subdirs
                if not subdir.getName().startswith(("_", "."))
            ]


def set_modification_time(spark: SparkSession, path: str, milliseconds: int) -> None:
    """Set a file's modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.setTimes(hadoop_path, milliseconds, -1)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def publish_once(spark: SparkSession, folder: str, file_name: str, text: str) -> bool:
    """Atomically create ``folder`` with one complete file in it, unless another writer already created it.

    The directory is staged under a temporary name and then renamed. A rename does not replace an existing
    directory, so exactly one of several concurrent writers gets ``True``.
    """
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_dir = f"{folder.rsplit('/', 1)[0]}/{staging_name}"
    fs, target_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(target_path):
        return False
    _write_text(spark, f"{staging_dir}/{file_name}", text)
    renamed = fs.rename(_get_filesystem_and_path(spark, staging_dir)[1], target_path)
    return renamed and not exists(spark, f"{folder}/{staging_name}")


def temporary_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``, registered so this process can delete it with ``remove_temporary``."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _temporary_paths.add(path)
    return path


def create_temporary_directory(spark: SparkSession, parent: str, label: str) -> str:
    """Create a directory under ``parent`` that is deleted recursively when the process exits."""
    path = temporary_path(parent, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary(spark: SparkSession, path: str) -> None:
    """Delete a directory that this process obtained from ``temporary_path``. Other paths raise ``ValueError``."""
    if path not in _temporary_paths:
        raise ValueError(f"{path} is not a temporary folder of this run")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def get_input_roots(df: DataFrame) -> set[str]:
    """Return the root input paths of ``df`` without listing directory contents.

    Falls back to ``df.inputFiles()`` if the plan includes a Hive, V2 or non-file data source.
    """
    roots = set()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            roots.update(
                filter(
                    None,
                    leaf.relation().location().rootPaths().mkString("\0").split("\0"),
                )
            )
        elif leaf.nodeName() in (
            "LogicalRelation",
            "HiveTableRelation",
            "DataSourceV2Relation",
        ):
            return {decode_uri(file_uri) for file_uri in df.inputFiles()}
    return roots


def require_no_input_overlap(
    spark: SparkSession, inputs: Iterable[str], target: str
) -> None:
    """Raise if ``target`` equals, contains or is inside any of ``inputs``, as overwriting it would destroy them."""
    target_prefix = qualify_path(spark, target).rstrip("/") + "/"
    for path in inputs:
        input_prefix = qualify_path(spark, path).rstrip("/") + "/"
        if input_prefix.startswith(target_prefix) or target_prefix.startswith(
            input_prefix
        ):
            raise ValueError(
                f"refusing to replace {target}, which overlaps the input {path}"
            )


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any path equals or is nested inside another."""
    prefixes = [qualify_path(spark, path).rstrip("/") + "/" for path in paths]
    for outer, inner in permutations(prefixes, 2):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must not lie within {outer}")


def require_absent(spark: SparkSession, target: str) -> None:
    """Raise if ``target`` already exists."""
    if exists(spark, target):
        raise FileExistsError(f"{target} exists already")


def require_not_a_file(spark: SparkSession, target: str) -> None:
    """Raise if ``target`` is a regular file, which Spark would silently replace with a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        raise ValueError(f"refusing to replace the file {target} with a folder")
