"""Reports on fire department dispatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    desc,
    sort_array,
    try_divide,
    year,
)

from millrace.functions.conditions import all_not_null
from millrace.functions.dates import parse_us_date, parse_us_datetime
from millrace.functions.numbers import finite_or_null, is_finite, sum_or_zero
from millrace.operators.ranking import top_ranks
from millrace.operators.sketches import estimate_distinct, approx_frequent_values

MEDICAL_CALL_TYPE = "Medical Incident"
SLOW_RESPONSE_MINUTES = 5


def call_year() -> Column:
    """Return the year of the call, or null if its date is invalid."""
    return year(parse_us_date(col("call_date")))


def available_at() -> Column:
    """Return the timestamp when the unit became available again, or null if it is invalid."""
    return parse_us_datetime(col("available_dt_tm"))


def _is_slow(minutes: float) -> Column:
    return (col("delay") > minutes) & is_finite(col("delay"))


def summary(calls: DataFrame) -> DataFrame:
    """Return one row with dispatch, call type and alarm counts, and the mean, min and max of finite delays.

    Pre-aggregating by call type turns the distinct count into a plain count of the grouped rows.
    """
    delay = finite_or_null(col("delay"))
    type_stats_df = calls.groupBy("call_type").agg(
        count("*").alias("n_rows"),
        F.sum("num_alarms").alias("alarms"),
        F.sum(delay).alias("delay_sum"),
        count(delay).alias("n_delays"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
    )
    return type_stats_df.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        count("call_type").alias("distinct_call_types"),
        F.sum("alarms").alias("total_alarms"),
        try_divide(F.sum("delay_sum"), F.sum("n_delays")).alias("avg_delay"),
        F.min("min_delay").alias("min_delay"),
        F.max("max_delay").alias("max_delay"),
    )


def non_medical_calls(calls: DataFrame) -> DataFrame:
    """The dispatches of a known kind other than a medical incident."""
    non_medical_df = calls.filter(col("call_type") != MEDICAL_CALL_TYPE)
    return non_medical_df.select("incident_number", "available_dt_tm", "call_type")


def slow_responses(
    calls: DataFrame, minutes: float = SLOW_RESPONSE_MINUTES
) -> DataFrame:
    """Return dispatches whose response delay exceeds ``minutes``."""
    slow_df = calls.filter(_is_slow(minutes)).select("call_number", "unit_id", "delay")
    return slow_df.withColumnRenamed("delay", "response_delayed_in_mins")


def timestamps(calls: DataFrame) -> DataFrame:
    """Parse each dispatch's three date strings into timestamps."""
    return calls.select(
        "call_number",
        "unit_id",
        parse_us_date(col("call_date")).alias("incident_date"),
        parse_us_date(col("watch_date")).alias("on_watch_date"),
        available_at().alias("available_at"),
    )


def call_types(calls: DataFrame) -> DataFrame:
    """Return the distinct non-null call types."""
    return calls.select("call_type").dropna().distinct()


def call_years(calls: DataFrame) -> DataFrame:
    """Return the distinct call years in ascending order, with null first if any date is invalid."""
    return calls.select(call_year().alias("call_year")).distinct().orderBy("call_year")


def top_call_types(calls: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` call types by dispatch count, breaking ties by name."""
    counts_df = (
        calls.filter(all_not_null("call_type"))
        .groupBy("call_type")
        .agg(count("*").alias("n_rows"))
    )
    return counts_df.orderBy(desc("n_rows"), "call_type").limit(n)


def rank_slowest_neighborhoods(
    calls: DataFrame, n: int = 3, minutes: float = SLOW_RESPONSE_MINUTES
) -> DataFrame:
    """Return the neighborhoods with the ``n`` highest slow response counts per year, including ties."""
    counts_df = (
        calls.withColumn("call_year", call_year())
        .filter(_is_slow(minutes) & all_not_null("neighborhood", "call_year"))
        .groupBy("call_year", "neighborhood")
        .agg(count("*").alias("n_slow"), avg("delay").alias("avg_slow_delay"))
    )
    return top_ranks(counts_df, ["call_year"], "n_slow", n, rank_as="slow_rank")


def aggregate_by_call(calls: DataFrame) -> DataFrame:
    """Return one row per call with its units, highest alarm level, first response delay and time cleared.

    ``collect_set`` deduplicates units within each task, so the array size is bounded by the number
    of units, regardless of how many duplicate rows a call has.
    """
    return (
        calls.filter(all_not_null("call_number"))
        .groupBy("call_number")
        .agg(
            sort_array(collect_set("unit_id")).alias("units"),
            F.max("num_alarms").alias("max_alarms"),
            F.min(finite_or_null(col("delay"))).alias("first_response_mins"),
            F.max(available_at()).alias("cleared_at"),
        )
    )


def estimate_addresses_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Return the dispatch count and approximate distinct address count for each neighborhood."""
    return calls.groupBy("neighborhood").agg(
        count("*").alias("n_rows"),
        estimate_distinct(col("address")).alias("approx_addresses"),
    )


def find_frequent_addresses(calls: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return addresses that account for more than ``min_share`` of dispatches, with approximate counts."""
    frequent_df = approx_frequent_values(calls, col("address"), min_share)
    return frequent_df.select(col("value").alias("address"), "approx_rows")
