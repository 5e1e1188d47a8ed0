"""Data quality operators for profiling columns and quarantining invalid rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    posexplode,
    to_json,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)

from millrace.functions.conditions import is_true
from millrace.functions.numbers import sum_or_zero
from millrace.sources.files import read_files, write_files
from millrace.sources.inline import create_dataframe

_QUARANTINED_COLUMN = "quarantined"


def _to_lossless_string(field: StructField) -> Column:
    """Serialize a column to strings that are equal if and only if the original values are equal."""
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0).cast("string")
    if isinstance(field.dataType, TimestampType):
        return unix_micros(value).cast("string")
    return (
        value.cast("string")
        if isinstance(field.dataType, AtomicType)
        else to_json(value)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact counts for each column: column_name, n_rows, n_null, n_blank and n_distinct.

    A blank is a string that is empty or all spaces. A single scan computes value counts for all columns,
    partitioned by value, and the statistics are then aggregated from those counts.
    """
    fields = df.schema.fields
    unpivoted = df.select(
        posexplode(array(*map(_to_lossless_string, fields))).alias("position", "value")
    )
    value = col("value")
    occurrences = col("count")
    stats = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(occurrences).alias("n_rows"),
            sum_or_zero(when(value.isNull(), occurrences)).alias("n_null"),
            sum_or_zero(when(trim(value) == "", occurrences)).alias("n_blank"),
            count(value).alias("n_distinct"),
        )
    )
    column_metadata = [
        (position, f.name, isinstance(f.dataType, StringType))
        for position, f in enumerate(fields)
    ]
    columns = create_dataframe(
        df.sparkSession,
        column_metadata,
        "position INT, column_name STRING, is_text BOOLEAN",
    )
    n_blank = when(col("is_text"), col("n_blank")).alias("n_blank")
    profile = columns.join(stats, "position", "left")
    return profile.select(
        "column_name", "n_rows", "n_null", n_blank, "n_distinct"
    ).fillna(0)


@dataclass(frozen=True)
class LoadResult:
    """The loaded and quarantined tables written by ``load_with_quarantine``."""

    loaded: DataFrame
    quarantined: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the union of the loaded and quarantined rows."""
        return self.loaded.unionByName(self.quarantined)


def load_with_quarantine(
    df: DataFrame, is_valid: Column, path: str, mode: str = "errorifexists"
) -> LoadResult:
    """Store valid rows in ``<path>/quarantined=false`` and all others in ``<path>/quarantined=true``.

    Each is a Parquet table of its own. One pass over the input writes both and one commit publishes
    both, so no row ends up in neither.
    """
    flagged = df.withColumn(_QUARANTINED_COLUMN, ~is_true(is_valid))
    write_files(flagged, path, mode=mode, partition_by=[_QUARANTINED_COLUMN])
    stored = read_files(df.sparkSession, path, schema=flagged.schema)
    return LoadResult(
        loaded=stored.filter(~col(_QUARANTINED_COLUMN)).drop(_QUARANTINED_COLUMN),
        quarantined=stored.filter(col(_QUARANTINED_COLUMN)).drop(_QUARANTINED_COLUMN),
    )
