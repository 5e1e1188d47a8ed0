"""A versioned Parquet table.

Every operation writes new folders with Spark and then commits a version that lists them. Until
then readers see a consistent snapshot of the previous version, so a failed job is safe to rerun.
Files are never modified or deleted.

Deletes and updates are copy-on-write: they rewrite only the folders that contain a matching row.
Merges are merge-on-read: they write only the changes, which readers apply. A merge compacts the
table once there are more than ``max_change_folders`` change folders.

A commit is a single rename. On HDFS and POSIX file systems this also detects write conflicts; on
an object store without atomic renames, use only one writer per table at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, when
from pyspark.sql.types import StructType

from millrace.functions.conditions import Condition, all_not_null, as_condition, is_true
from millrace.lake.folders import DataFolders, count_writes
from millrace.lake.versions import StreamPosition, Version, VersionLog
from millrace.operators.changes import (
    MergeSpec,
    drop_tombstones,
    merge_changes,
    get_latest_per_key,
)
from millrace.operators.columns import add_missing_columns
from millrace.sources import filesystem
from millrace.sources.schemas import to_struct_type, require_same_columns, merge_schemas


def _to_nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _schema_with_cdc_metadata(version: Version) -> StructType:
    return merge_schemas(
        to_struct_type(version.schema), to_struct_type(version.stamp_schema)
    )


def _folder_schema(version: Version) -> StructType:
    return (
        _schema_with_cdc_metadata(version)
        if version.folders_stamped
        else to_struct_type(version.schema)
    )


class VersionedTable:
    """A handle to the table at ``path``. Write methods return the current version after the write."""

    def __init__(self, spark: SparkSession, path: str, max_change_folders: int = 16):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self._max_change_folders = max_change_folders
        self._log = VersionLog(spark, self.path)
        self._folders = DataFolders(spark, self.path)

    @classmethod
    def create(
        cls, df: DataFrame, path: str, partition_by: str | None = None
    ) -> VersionedTable:
        """Write ``df`` as version 0 of a new table, with one folder per value of ``partition_by``."""
        table = cls(df.sparkSession, path)
        if table.exists():
            raise FileExistsError(f"there is a table at {path} already")
        folders = table._folders.write(df, partition_by)
        table._log.publish(
            Version(
                0,
                "create",
                _to_nullable_ddl(df.schema),
                folders,
                partition_by,
                added_folders=folders,
            )
        )
        return table

    @classmethod
    def declare(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> VersionedTable:
        """Return the table at ``path``, creating an empty one if needed. Its columns must match ``schema``."""
        table = cls(spark, path)
        if not table.exists():
            table._log.publish(Version(0, "create", _to_nullable_ddl(schema), []))
        require_same_columns(to_struct_type(table.version().schema), schema)
        return table

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._log.latest_number() >= 0

    def version(self, number: int | None = None) -> Version:
        """Return the metadata of a version, by default the current one."""
        return self._log.get(number)

    def history(self) -> list[Version]:
        """Return the metadata of all versions, oldest first."""
        return [
            self._log.get(number) for number in range(self._log.latest_number() + 1)
        ]

    def read(self, number: int | None = None, with_order: bool = False) -> DataFrame:
        """Read the table as of a version, by default the current one.

        If the table has a merge spec, ``with_order`` adds the ordering columns of the latest change
        applied to each row; they are null for rows that no change has affected.
        """
        version = self.version(number)
        df = self.stored_rows(version)
        if version.rule is None:
            return df
        active_df = drop_tombstones(df, version.rule)
        return (
            active_df
            if with_order
            else active_df.select(*to_struct_type(version.schema).names)
        )

    def stored_rows(self, version: Version) -> DataFrame:
        """Return a version's rows, including CDC metadata and tombstones if it has a merge spec."""
        df = self._folders.read(
            version.folders, _folder_schema(version), bool(version.partition_by)
        )
        if version.rule is None:
            return df
        if not version.change_folders:
            return add_missing_columns(df, version.stamp_schema)
        return merge_changes(
            df,
            self._folders.read(
                version.change_folders, _schema_with_cdc_metadata(version)
            ),
            version.rule,
        )

    def merged_changes(self, merges: Sequence[Version]) -> DataFrame:
        """Return the changes written by ``merges``, one per key and merge, with the version number as ``_version``."""
        version_by_folder = {
            folder: merge.number for merge in merges for folder in merge.added_folders
        }
        return self._folders.read_numbered(
            version_by_folder, _schema_with_cdc_metadata(merges[-1]), "_version"
        )

    def append(
        self,
        df: DataFrame,
        evolve: bool = False,
        position: StreamPosition | None = None,
    ) -> Version:
        """Append rows, matching columns by name. Raises ``SchemaMismatchError`` before anything is written.

        With ``evolve``, new columns are added to the schema and missing ones are null; types must still match.
        Pending changes are compacted first so that they cannot override the new rows.
        """
        current = self.version()
        schema = to_struct_type(current.schema)
        if evolve:
            schema = merge_schemas(schema, df.schema)
            df = add_missing_columns(df, schema)
        require_same_columns(schema, df.schema)
        state = replace(current, schema=_to_nullable_ddl(schema))
        if state.rule:
            _validate_cdc_metadata(state)
        if state.change_folders:
            state = self._folded(state)
        added = self._folders.write(df.select(*schema.names), state.partition_by)
        return self._publish(
            replace(state, folders=state.folders + added), "append", position, added
        )

    def overwrite(
        self, df: DataFrame, position: StreamPosition | None = None
    ) -> Version:
        """Replace all rows. ``df`` may be derived from the table itself."""
        current = self.version()
        require_same_columns(to_struct_type(current.schema), df.schema)
        folders = self._folders.write(df, current.partition_by)
        state = replace(
            current, folders=folders, change_folders=[], folders_stamped=False
        )
        return self._publish(state, "overwrite", position)

    def delete_where(self, condition: Condition) -> Version:
        """Delete rows where ``condition`` is true. Rows where it evaluates to null are kept."""

        def apply_delete(
            df: DataFrame, predicate: Column, version: Version
        ) -> DataFrame:
            if not version.folders_stamped:
                return df.filter(~is_true(predicate))
            delete_flag = version.rule.delete_flag
            # Keep a tombstone for rows written by a merge, or an older change could reinsert them.
            retained_df = df.filter(
                ~is_true(predicate) | all_not_null(*version.rule.order_by)
            )
            return retained_df.withColumn(
                delete_flag, when(predicate, True).otherwise(col(delete_flag))
            )

        return self._rewrite("delete", condition, apply_delete)

    def update_where(
        self, condition: Condition, assignments: Mapping[str, Column]
    ) -> Version:
        """Set columns where ``condition`` is true. All expressions are evaluated against the original row."""

        def apply_update(
            df: DataFrame, predicate: Column, version: Version
        ) -> DataFrame:
            schema = to_struct_type(version.schema)
            return df.withColumns(
                {
                    name: when(predicate, value.cast(schema[name].dataType)).otherwise(
                        col(name)
                    )
                    for name, value in assignments.items()
                }
            )

        return self._rewrite("update", condition, apply_update)

    def merge(
        self,
        changes: DataFrame,
        spec: MergeSpec,
        position: StreamPosition | None = None,
    ) -> Version:
        """Upsert and delete by key in a single version. Replaying a change leaves the rows unchanged."""
        state = self._under_rule(changes, spec)
        latest_df = get_latest_per_key(
            _validate_changes(changes, state), spec.keys, spec.order_by
        )
        added = self._folders.write(latest_df)
        state = replace(state, change_folders=state.change_folders + added)
        return self._publish(self._folded_if_due(state), "merge", position, added)

    def merge_batches(
        self, changes: DataFrame, spec: MergeSpec, batch_column: str
    ) -> Version:
        """Merge batches in ascending id order, one version each, skipping those already processed.

        All batches are deduplicated and written in a single pass over ``changes``.
        """
        state = self._under_rule(changes, spec)
        unprocessed_df = changes.filter(
            ~col(batch_column).isin(state.batches_seen) | col(batch_column).isNull()
        )
        validated_df = _validate_changes(
            unprocessed_df.withColumn("_batch", col(batch_column)), state, "_batch"
        )
        latest_df = get_latest_per_key(
            validated_df, [*spec.keys, "_batch"], spec.order_by
        )
        folders = {
            int(folder.rsplit("=", 1)[1]): folder
            for folder in self._folders.write(latest_df, "_batch")
        }
        for batch_id in sorted(folders):
            added = [folders[batch_id]]
            batches_seen = [*state.batches_seen, batch_id]
            state = replace(
                state,
                change_folders=state.change_folders + added,
                batches_seen=batches_seen,
            )
            if batch_id == max(folders):
                state = self._folded_if_due(state)
            state = self._publish(state, "merge", added=added, batch=batch_id)
        return self.version()

    def compact(self) -> Version:
        """Compact pending changes and separate appends into one write, so reads are a plain scan of few files."""
        current = self.version()
        if not current.change_folders and count_writes(current.folders) <= 1:
            return current
        return self._publish(self._folded(current), "compact")

    def restore(self, number: int) -> Version:
        """Restore an earlier version by committing it as a new one, without copying data.

        Rolled-back versions remain readable. Their batches still count as processed, so replaying
        the feed does not reapply them; use ``merge`` to apply a corrected batch.
        """
        current = self.version()
        state = replace(
            self.version(number),
            number=current.number,
            batches_seen=current.batches_seen,
            stream_positions=current.stream_positions,
        )
        return self._publish(state, "restore")

    def _publish(
        self,
        state: Version,
        operation: str,
        position: StreamPosition | None = None,
        added: Sequence[str] = (),
        batch: int | None = None,
    ) -> Version:
        """Commit ``state`` as version ``state.number + 1``."""
        if position:
            state = replace(
                state,
                stream_positions={
                    **state.stream_positions,
                    position.source: position.batch_id,
                },
            )
        return self._log.publish(
            replace(
                state,
                number=state.number + 1,
                operation=operation,
                added_folders=list(added),
                batch=batch,
            )
        )

    def _under_rule(self, changes: DataFrame, spec: MergeSpec) -> Version:
        """Return the current version with ``spec`` attached. The spec cannot change after the first merge."""
        current = self.version()
        if current.rule is None:
            current = replace(
                current,
                rule=spec,
                stamp_schema=_to_nullable_ddl(changes.select(*spec.stamps).schema),
            )
            _validate_cdc_metadata(current)
        elif current.rule != spec:
            raise ValueError(f"the table is merged by {current.rule}, not by {spec}")
        return current

    def _folded(self, state: Version, df: DataFrame | None = None) -> Version:
        folders = self._folders.write(
            self.stored_rows(state) if df is None else df, state.partition_by
        )
        return replace(
            state,
            folders=folders,
            change_folders=[],
            folders_stamped=state.rule is not None,
        )

    def _folded_if_due(self, state: Version) -> Version:
        return (
            self._folded(state)
            if len(state.change_folders) > self._max_change_folders
            else state
        )

    def _rewrite(
        self,
        operation: str,
        condition: Condition,
        transform: Callable[[DataFrame, Column, Version], DataFrame],
    ) -> Version:
        """Apply ``transform`` to the folders, if any, that contain an active row matching ``condition``."""
        current = self.version()
        predicate = as_condition(condition)
        if current.change_folders or current.folders_stamped:
            predicate &= ~is_true(col(current.rule.delete_flag))
        if current.change_folders:
            df = self.stored_rows(current)
            if df.filter(predicate).isEmpty():
                return current
            rewritten_df = transform(
                df, predicate, replace(current, folders_stamped=True)
            )
            return self._publish(self._folded(current, rewritten_df), operation)

        schema = _folder_schema(current)
        partitioned = bool(current.partition_by)
        affected = self._folders.holding(
            current.folders, schema, partitioned, predicate
        )
        if not affected:
            return current
        rewritten_df = transform(
            self._folders.read(affected, schema, partitioned), predicate, current
        )
        folders = sorted(set(current.folders) - set(affected)) + self._folders.write(
            rewritten_df, current.partition_by
        )
        return self._publish(replace(current, folders=folders), operation)


def _validate_cdc_metadata(version: Version) -> None:
    """Reject a table column that is also the delete flag, or an ordering column with a different type."""
    if version.rule.delete_flag in to_struct_type(version.schema).names:
        raise ValueError(
            f"the delete flag {version.rule.delete_flag} cannot be a column of the table"
        )
    _schema_with_cdc_metadata(version)


def _validate_changes(
    changes: DataFrame, version: Version, *extra_columns: str
) -> DataFrame:
    """Select the stored columns and ``extra_columns``. A null key, ordering or extra column fails the job."""
    schema = _schema_with_cdc_metadata(version)
    require_same_columns(
        schema,
        StructType([field for field in changes.schema if field.name in schema.names]),
    )
    required = [*version.rule.keys, *version.rule.order_by, *extra_columns]
    not_null_check = assert_true(
        all_not_null(*required), f"a change has a null in one of {required}"
    )
    return changes.filter(not_null_check.isNull()).select(*schema.names, *extra_columns)
