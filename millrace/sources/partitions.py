"""Delete rows from plain partitioned Parquet directories by rewriting only the affected partitions.

Retained rows are first written to a staging directory next to the partitions, which readers ignore.
A rewrite plan then lists the partitions to replace. A failure before the plan is committed leaves the
data unchanged. After that point, the next run completes the rewrite from the staged data, so no other
writes may occur in between.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from millrace.functions.conditions import is_true
from millrace.sources import filesystem
from millrace.sources.files import read_files, write_files
from millrace.sources.schemas import Schema

_DRAFT = "_rewrite"


def _apply_rewrite_plan(
    spark: SparkSession, root: str, schema: Schema, column: str, plan: str
) -> None:
    retained_df = read_files(spark, f"{plan.rpartition('/')[0]}/rows", schema=schema)
    for value in json.loads(filesystem.read_text(spark, f"{plan}/partitions.json")):
        partition_dir = f"{root}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        write_files(
            retained_df.filter(col(column).eqNullSafe(value)).drop(column),
            partition_dir,
            mode="overwrite",
        )


def _recover_interrupted_rewrites(
    spark: SparkSession, root: str, schema: Schema, column: str
) -> None:
    for staging_dir in (
        f"{root}/{name}"
        for name in filesystem.list_names(spark, root)
        if name.startswith(_DRAFT)
    ):
        entries = filesystem.list_names(spark, staging_dir)
        for plan_name in (
            name
            for name in entries
            if name.startswith("plan") and "done" not in entries
        ):
            _apply_rewrite_plan(
                spark, root, schema, column, f"{staging_dir}/{plan_name}"
            )
            filesystem.publish_once(
                spark,
                f"{staging_dir}/done",
                "README",
                "This draft is no longer needed.\n",
            )


def delete_where(
    spark: SparkSession, root: str, schema: Schema, column: str, condition: Column
) -> None:
    """Delete rows matching ``condition`` from a dataset partitioned by the integer ``column`` of ``schema``.

    Unaffected partitions are not rewritten. A partition whose rows are all deleted reads as empty.
    """
    _recover_interrupted_rewrites(spark, root, schema, column)
    df = read_files(spark, root, schema=schema)
    partition_values = [
        value for (value,) in df.filter(condition).select(column).distinct().collect()
    ]
    if not partition_values:
        return
    is_affected = coalesce(
        col(column).isin([x for x in partition_values if x is not None]), lit(False)
    )
    is_affected |= col(column).isNull() & lit(None in partition_values)
    staging_dir = filesystem.temporary_path(root, _DRAFT)
    write_files(
        df.filter(is_affected & ~is_true(condition)),
        f"{staging_dir}/rows",
        partition_by=[column],
    )
    plan_dir = filesystem.temporary_path(staging_dir, "plan")
    filesystem.publish_once(
        spark, plan_dir, "partitions.json", json.dumps(partition_values)
    )
    _apply_rewrite_plan(spark, root, schema, column, plan_dir)
    # Delete the plan first so that recovery never applies partially deleted staging data.
    filesystem.remove_temporary(spark, plan_dir)
    filesystem.remove_temporary(spark, staging_dir)
