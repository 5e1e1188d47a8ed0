"""DataFrame unions with schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.sources.schemas import require_same_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames in ``dfs``, keeping duplicates.

    Columns are matched by name and must have the same types. Spark's ``union`` would match them by
    position and silently coerce types.
    """
    first_df, *other_dfs = dfs
    for other_df in other_dfs:
        require_same_columns(first_df.schema, other_df.schema)
    return reduce(DataFrame.unionByName, other_dfs, first_df)


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Apply ``union_all`` with a leading ``source_col`` column that identifies each row's source."""
    return union_all(
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )
