"""Candy count aggregations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from millrace.operators.aggregates import complete_grid
from millrace.operators.sets import union_with_source
from millrace.scratch import materialize
from millrace.sources.files import read_csv_infer_schema

# Maps the CSV headers in candy exports to canonical column names.
HEADER_NAMES = {"State": "state_code", "Color": "color", "Count": "candy_count"}


def read_candy_csv(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Read candy counts from CSV, taking column names from the header and inferring the count's type."""
    string_cols = ("state_code", "color", "State", "Color")
    return read_csv_infer_schema(
        spark, path, keep_as_text=string_cols, **csv_options
    ).withColumnsRenamed(HEADER_NAMES)


@dataclass(frozen=True)
class CandyTotals:
    """Totals by state and color in descending order, for all states and for a single state."""

    all_states: DataFrame
    one_state: DataFrame

    def combined(self) -> DataFrame:
        """Union both reports, with a ``report`` column that identifies each row's source."""
        combined_df = union_with_source(
            {"all": self.all_states, "state": self.one_state}, "report"
        )
        return combined_df.orderBy("report", desc("total"))


def compute_candy_totals(candy_counts: DataFrame, state: str = "CA") -> CandyTotals:
    """Aggregate candy counts once and derive both reports from the materialized totals."""
    total = F.sum(col("candy_count").cast("bigint")).alias("total")
    totals_df = materialize(
        candy_counts.groupBy("state_code", "color").agg(total), "candy-totals"
    ).orderBy(desc("total"))
    return CandyTotals(totals_df, totals_df.filter(col("state_code") == state))


def build_state_color_grid(candy_counts: DataFrame) -> DataFrame:
    """Return the row count and total for every state and color, filling missing combinations with zero."""
    totals_df = candy_counts.groupBy("state_code", "color").agg(
        count("*").alias("n_tallies"), F.sum("candy_count").alias("total")
    )
    return complete_grid(totals_df, "state_code", "color").fillna(0)
