"""A table's commit log: one small JSON file per version, listing that version's data folders."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from millrace.operators.changes import MergeSpec
from millrace.sources import filesystem

log = logging.getLogger(__name__)

_VERSION_FILE_NAME = "version.json"


class VersionNotFoundError(LookupError):
    """The requested version does not exist, or the table has no versions."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed the version first. Nothing was changed, and the job is safe to retry."""


class StreamPosition(NamedTuple):
    """A streaming source's read position, committed with the resulting version to detect replays."""

    source: str
    batch_id: int


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. Folders are relative to the table path and immutable once listed."""

    number: int
    operation: str
    schema: str
    folders: list[str]
    partition_by: str | None = None
    # Folders with the rows appended or the changes merged by this version.
    added_folders: list[str] = field(default_factory=list)
    # Uncompacted changes that readers apply on top of ``folders``. Each folder has one row per key.
    change_folders: list[str] = field(default_factory=list)
    rule: MergeSpec | None = None
    # Schema of the CDC metadata columns, and whether ``folders`` include those columns and tombstones.
    stamp_schema: str | None = None
    folders_stamped: bool = False
    # The batch merged by this version, and all batches processed so far.
    batch: int | None = None
    batches_seen: list[int] = field(default_factory=list)
    stream_positions: dict[str, int] = field(default_factory=dict)

    def last_taken(self, source: str) -> int:
        """Return the last micro-batch id committed from ``source`` as of this version, or -1."""
        return self.stream_positions.get(source, -1)

    def has_taken(self, position: StreamPosition) -> bool:
        """Return whether a micro-batch has been committed as of this version."""
        return position.batch_id <= self.last_taken(position.source)


class VersionLog:
    """Reads and commits the versions under ``<table>/_versions``."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._folder = f"{table_path}/_versions"
        self._known: dict[int, Version] = {}

    def _exists(self, number: int) -> bool:
        return filesystem.exists(
            self._spark, f"{self._folder}/{number}/{_VERSION_FILE_NAME}"
        )

    def latest_number(self) -> int:
        """Return the latest version number, or -1 if there is none.

        Version numbers are contiguous, so an exponential search avoids listing a long history.
        """
        latest, step = max(self._known, default=-1), 1
        while self._exists(latest + step):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self._exists(latest + step):
                latest += step
        return latest

    def get(self, number: int | None = None) -> Version:
        """Return the version with the given number, by default the latest."""
        number = max(self.latest_number(), 0) if number is None else number
        if number not in self._known:
            if not self._exists(number):
                raise VersionNotFoundError(
                    f"there is no version {number} in {self._folder}"
                )
            record = json.loads(
                filesystem.read_text(
                    self._spark, f"{self._folder}/{number}/{_VERSION_FILE_NAME}"
                )
            )
            if spec := record["rule"]:
                record["rule"] = MergeSpec(
                    tuple(spec["keys"]), tuple(spec["order_by"]), spec["delete_flag"]
                )
            self._known[number] = Version(**record)
        return self._known[number]

    def publish(self, version: Version) -> Version:
        """Commit ``version`` atomically. Raises ``ConcurrentWriteError`` if its number already exists."""
        payload = json.dumps(asdict(version), indent=1)
        if not filesystem.publish_once(
            self._spark, f"{self._folder}/{version.number}", _VERSION_FILE_NAME, payload
        ):
            raise ConcurrentWriteError(
                f"version {version.number} in {self._folder} was published by another writer"
            )
        log.info(
            "published version %d (%s) in %s",
            version.number,
            version.operation,
            self._folder,
        )
        self._known[version.number] = version
        return version
