"""Change data capture (CDC) merges that tolerate late, duplicate and out-of-order changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from millrace.functions.conditions import all_of, is_true


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for a CDC merge. For each key, the change with the greatest ``order_by`` values applies.

    A change is a delete if its ``delete_flag`` is true, and a full-row upsert otherwise. The key and
    ordering columns of a change must not be null.
    """

    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    delete_flag: str

    @property
    def stamps(self) -> tuple[str, ...]:
        """The CDC metadata columns, which record the last change applied to a row."""
        return (*self.order_by, self.delete_flag)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the full row with the greatest ``order_by`` values. Nulls sort lowest.

    Uses an aggregate rather than a window, so a hot key shuffles only one row per task.
    ``count_as`` adds a column with each key's row count before deduplication.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    counts = {count_as: count("*").alias(count_as)} if count_as else {}
    deduplicated = df.groupBy(*keys).agg(latest_row, *counts.values())
    return deduplicated.select(
        *(name if name in keys else f"_newest.{name}" for name in df.columns), *counts
    )


def merge_changes(target: DataFrame, changes: DataFrame, spec: MergeSpec) -> DataFrame:
    """Merge ``changes`` into ``target``, returning the target columns plus the CDC metadata columns.

    Deleted rows remain as tombstones, which ``drop_tombstones`` filters out. The metadata and tombstones
    make further merges safe: a stale change cannot overwrite a row or restore a deleted one. Rows with
    no matching change are only filtered, never aggregated.
    """
    columns = list(dict.fromkeys([*target.columns, *spec.stamps]))
    keys = list(spec.keys)
    changed_keys = changes.select(*keys).distinct()
    candidates = changes.select(*columns)
    if set(spec.order_by) <= set(target.columns):
        versioned = target.filter(
            all_of(col(name).isNotNull() for name in spec.order_by)
        )
        candidates = candidates.unionByName(
            versioned.join(changed_keys, keys, "left_semi"), allowMissingColumns=True
        )
    unchanged = target.join(changed_keys, keys, "left_anti")
    return get_latest_per_key(candidates, keys, spec.order_by).unionByName(
        unchanged, allowMissingColumns=True
    )


def drop_tombstones(merged: DataFrame, spec: MergeSpec) -> DataFrame:
    """Remove tombstones and the delete flag column from the output of ``merge_changes``."""
    return merged.filter(~is_true(col(spec.delete_flag))).drop(spec.delete_flag)
