"""Running totals of a stream, kept in a versioned table.

Totals and stream position are published together, so a stop at any moment neither loses nor doubles
a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.conditions import Condition, is_true
from millrace.lake.table import VersionedTable
from millrace.lake.versions import StreamPosition
from millrace.streaming.streams import write_stream_in_batches


class Metric(NamedTuple):
    """A per-row value and an aggregate that can combine its own partial results, such as ``F.sum`` or ``F.max``."""

    aggregate: Callable[[str], Column]
    value: Column


def row_count(condition: Condition = "true") -> Metric:
    """Return a metric that counts the rows matching ``condition``."""
    return Metric(F.sum, is_true(condition).cast("int"))


@dataclass(frozen=True)
class AggregationSpec:
    """The grouping ``keys`` and the named metrics to compute for each group."""

    keys: Sequence[str]
    figures: Mapping[str, Metric]

    def of(self, df: DataFrame, on_top_of: DataFrame | None = None) -> DataFrame:
        """Aggregate ``df``, merging in the previous totals from ``on_top_of`` if provided."""
        values_df = df.select(
            *self.keys,
            *(metric.value.alias(name) for name, metric in self.figures.items()),
        )
        if on_top_of is not None:
            values_df = values_df.unionByName(on_top_of)
        agg_exprs = (
            metric.aggregate(name).alias(name) for name, metric in self.figures.items()
        )
        return values_df.groupBy(*self.keys).agg(*agg_exprs)


def _update_totals(
    table: VersionedTable,
    spec: AggregationSpec,
    batch_df: DataFrame,
    position: StreamPosition,
) -> None:
    current_version = table.version()
    if set(current_version.stream_positions) - {position.source}:
        raise ValueError(
            f"the totals at {table.path} belong to another checkpoint; adding would count rows twice"
        )
    if current_version.has_taken(position):
        # The totals already include this batch, but the state store may not, so evaluate it anyway.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.overwrite(
            spec.of(batch_df, on_top_of=table.read(current_version.number)), position
        )


def write_running_totals(
    stream_df: DataFrame, spec: AggregationSpec, path: str, checkpoint: str
) -> DataFrame:
    """Aggregate a stream into the totals table at ``path``, creating it if needed, and return the updated totals."""
    table = VersionedTable.declare(
        stream_df.sparkSession, path, spec.of(stream_df).schema
    )
    write_stream_in_batches(
        stream_df,
        lambda batch_df, position: _update_totals(table, spec, batch_df, position),
        checkpoint,
    )
    return table.read()
