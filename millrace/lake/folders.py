"""Writing and reading the Parquet folders of a versioned table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat, lit, substring_index
from pyspark.sql.types import StructType

from millrace.sources import filesystem
from millrace.sources.files import write_files
from millrace.sources.inline import create_dataframe

_WRITE_ID_COLUMN = "_write"


def count_writes(folders: Sequence[str]) -> int:
    """Count the distinct writes that created ``folders``."""
    return len({folder.split("/")[0] for folder in folders})


def _source_folder() -> Column:
    """Return each row's source folder, as named by ``write`` but percent-encoded."""
    path_suffix = substring_index("_metadata.file_path", f"/{_WRITE_ID_COLUMN}=", -1)
    return concat(
        lit(f"{_WRITE_ID_COLUMN}="), substring_index(path_suffix, "/part-", 1)
    )


class DataFolders:
    """Manages the folders under ``<table>/data``: one per write, or one per write and partition value.

    Write folders use Hive-style partition names, so a single scan can read and prune the folders of many writes.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._root = f"{table_path}/data"

    def write(self, df: DataFrame, partition_by: str | None = None) -> list[str]:
        """Write ``df`` under a new write id and return the created folders."""
        folder = f"{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        path = f"{self._root}/{folder}"
        if partition_by is None:
            write_files(df, path)
            return [folder]
        write_files(df, path, partition_by=[partition_by])
        return [
            f"{folder}/{name}"
            for name in filesystem.list_names(self._spark, path)
            if "=" in name
        ]

    def _scan(
        self, folders: Sequence[str], schema: StructType, partitioned: bool
    ) -> DataFrame:
        paths = [f"{self._root}/{folder}" for folder in folders]
        if not partitioned:
            return self._spark.read.schema(schema).parquet(*paths)
        reader = self._spark.read.schema(
            StructType([*schema]).add(_WRITE_ID_COLUMN, "string")
        )
        return reader.option("basePath", self._root).parquet(*paths)

    def read(
        self, folders: Sequence[str], schema: StructType, partitioned: bool = False
    ) -> DataFrame:
        """Read ``folders`` with ``schema``; columns missing from a file are null."""
        if not folders:
            return create_dataframe(self._spark, [], schema)
        return self._scan(folders, schema, partitioned).select(*schema.names)

    def read_numbered(
        self, folder_numbers: Mapping[str, int], schema: StructType, number_col: str
    ) -> DataFrame:
        """Read the folders in ``folder_numbers`` in a single scan, adding each folder's number as ``number_col``."""
        df = self._scan(list(folder_numbers), schema, partitioned=False).withColumn(
            "_folder", _source_folder()
        )
        # The lookup is built from the argument and has one row per folder, so it is small enough to broadcast.
        lookup_df = create_dataframe(
            self._spark,
            list(folder_numbers.items()),
            f"_folder STRING, {number_col} INT",
        )
        return df.join(broadcast(lookup_df), "_folder").drop("_folder")

    def holding(
        self,
        folders: Sequence[str],
        schema: StructType,
        partitioned: bool,
        condition: Column,
    ) -> list[str]:
        """Return the folders that contain at least one row matching ``condition``."""
        if not folders:
            return []
        matched_df = (
            self._scan(folders, schema, partitioned)
            .filter(condition)
            .select(_source_folder().alias("folder"))
        )
        if len(folders) == 1:
            # With a single folder, stop at the first match to avoid a full scan.
            return [] if matched_df.isEmpty() else list(folders)
        return sorted(
            filesystem.decode_uri(row.folder) for row in matched_df.distinct().collect()
        )
