"""Row-level change history for versioned tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, max_by, struct, when
from pyspark.sql.types import StructType

from millrace.functions.conditions import first_matching_label, is_true
from millrace.lake.table import VersionedTable
from millrace.lake.versions import Version
from millrace.operators.sets import union_all
from millrace.sources.inline import create_dataframe
from millrace.sources.schemas import to_struct_type, merge_schemas

VersionTransition = tuple[Version, Version]


def _row_struct(df: DataFrame, schema: StructType, version: Version) -> Column:
    """Return a row of ``version`` as a struct with the merged schema of all versions."""
    available = set(to_struct_type(version.schema).names) & set(df.columns)
    return struct(
        *(col(name) if name in available else lit(None) for name in schema.names)
    ).cast(schema)


def _is_merge(step: VersionTransition) -> bool:
    return step[1].operation == "merge"


def _replay_merges(
    table: VersionedTable, steps: list[VersionTransition], schema: StructType
) -> DataFrame:
    """Compute before and after images for consecutive merges with a single shuffle of the affected rows.

    A merge stores one change per key, so no window partition has more rows than there are versions.
    """
    base, rule = steps[0][0], steps[-1][1].rule
    changes_df = table.merged_changes([version for _, version in steps])
    affected_df = table.stored_rows(base).join(
        changes_df.select(*rule.keys), list(rule.keys), "left_semi"
    )
    history_df = changes_df.unionByName(
        affected_df.withColumn("_version", lit(base.number)), allowMissingColumns=True
    )
    row_state = when(
        ~is_true(col(rule.delete_flag)), _row_struct(history_df, schema, base)
    )
    version_window = Window.partitionBy(*rule.keys).orderBy("_version")
    return (
        history_df.withColumn(
            "_after", max_by(row_state, struct(*rule.order_by)).over(version_window)
        )
        .select("_version", lag("_after").over(version_window), "_after")
        .toDF("version", "before", "after")
        .filter(col("version") > base.number)
    )


def _diff_versions(
    table: VersionedTable,
    step: VersionTransition,
    keys: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Compute before and after images for a non-merge operation by joining the two snapshots on ``keys``."""
    dfs = []
    for version, name in zip(step, ("before", "after")):
        df = table.read(version.number)
        dfs.append(
            df.select(
                struct(*keys).alias("key"), _row_struct(df, schema, version).alias(name)
            )
        )
    return (
        dfs[0]
        .join(dfs[1], "key", "full")
        .select(lit(step[1].number).alias("version"), "before", "after")
    )


def _iter_version_diffs(
    table: VersionedTable, keys: Sequence[str], since: int
) -> Iterator[DataFrame]:
    versions = [
        table.version(number) for number in range(since, table.version().number + 1)
    ]
    schema = StructType()
    for version in versions:
        schema = merge_schemas(schema, to_struct_type(version.schema))
    diff_schema = (
        StructType()
        .add("version", "integer")
        .add("before", schema)
        .add("after", schema)
    )
    yield create_dataframe(table.spark, [], diff_schema)
    for is_merge, steps in groupby(pairwise(versions), key=_is_merge):
        if is_merge:
            yield _replay_merges(table, list(steps), schema)
        else:
            yield from (
                _diff_versions(table, step, keys, schema)
                for step in steps
                if step[1].operation != "compact"
            )


def get_row_changes(
    table: VersionedTable, keys: Sequence[str], since: int = 0
) -> DataFrame:
    """Return one record per row changed in each version after ``since``: version, change, before, after.

    ``change`` is 'inserted', 'updated' or 'deleted'; ``before`` and ``after`` hold the full row, or
    null if it does not exist. ``keys`` must uniquely identify a row within every version.
    """
    before, after = col("before"), col("after")
    change_type = first_matching_label(
        {"inserted": before.isNull(), "deleted": after.isNull()}, otherwise="updated"
    )
    changed_df = union_all(_iter_version_diffs(table, keys, since)).filter(
        ~before.eqNullSafe(after)
    )
    return changed_df.select("version", change_type.alias("change"), "before", "after")


def summarize_versions(table: VersionedTable, keys: Sequence[str]) -> DataFrame:
    """Return one row per version: version, operation, batch, n_inserted, n_updated, n_deleted and n_rows."""
    initial_inserts_df = table.read(0).select(
        lit(0).alias("version"), lit("inserted").alias("change")
    )
    counts_df = (
        initial_inserts_df.unionByName(
            get_row_changes(table, keys).select("version", "change")
        )
        .groupBy("version")
        .agg(
            *(
                count_if(col("change") == kind).alias(f"n_{kind}")
                for kind in ("inserted", "updated", "deleted")
            )
        )
    )
    version_rows = [
        (version.number, version.operation, version.batch)
        for version in table.history()
    ]
    versions_df = create_dataframe(
        table.spark, version_rows, "version INT, operation STRING, batch BIGINT"
    )
    summary_df = versions_df.join(counts_df, "version", "left").fillna(
        0, ["n_inserted", "n_updated", "n_deleted"]
    )
    # The unpartitioned window is safe: it runs over one row per version, not over the whole table.
    return summary_df.withColumn(
        "n_rows",
        F.sum(col("n_inserted") - col("n_deleted")).over(Window.orderBy("version")),
    )
