"""Delay statistics by route, month, day and minute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring, unix_date

from millrace.functions.conditions import all_not_null
from millrace.functions.dates import is_packed_time, packed_month, parse_packed_time
from millrace.functions.numbers import rounded_mean
from millrace.operators.aggregates import pivot_by
from millrace.operators.distributions import integer_histogram, integer_percentiles
from millrace.operators.ranking import top_ranks
from millrace.operators.reuse import cached_view, reused
from millrace.operators.sets import union_all
from millrace.plans.flights.terms import HUBS, ROUTE_COLUMNS, VERY_LONG_DELAY_MINUTES
from millrace.scratch import materialize


def sum_delays_by_route(flights: DataFrame, origins: Sequence[str] = HUBS) -> DataFrame:
    """Return the total delay for each route departing from one of ``origins``."""
    departures = flights.filter(col("origin").isin(*origins))
    return departures.groupBy(*ROUTE_COLUMNS).agg(F.sum("delay").alias("total_delays"))


def rank_routes_by_delay(totals: DataFrame, n: int = 3) -> DataFrame:
    """Return each origin's routes with the ``n`` highest ``sum_delays_by_route`` totals, including ties."""
    return top_ranks(totals, ["origin"], "total_delays", n, rank_as="delay_rank")


def pivot_delays_by_month(
    flights: DataFrame, origin: str, month_labels: Mapping[int, str]
) -> DataFrame:
    """Pivot the mean and max delay from ``origin`` to each destination into two columns per labelled month."""
    departures = flights.filter(col("origin") == origin).withColumn(
        "month_no", packed_month(col("date_code"))
    )
    agg_exprs = {"avg_delay": rounded_mean("delay"), "max_delay": F.max("delay")}
    return pivot_by(departures, ["destination"], "month_no", month_labels, agg_exprs)


def compute_daily_trend(flights: DataFrame) -> DataFrame:
    """Compute each origin's daily mean delay and trailing seven-day mean, weighted by flight count.

    Flights are pre-aggregated by day, so each window partition has at most 365 rows.
    """
    midnight = parse_packed_time(concat("month_and_day", lit("0000")))
    daily_totals = (
        flights.filter(
            all_not_null("origin", "delay") & is_packed_time(col("date_code"))
        )
        .groupBy("origin", substring("date_code", 1, 4).alias("month_and_day"))
        .agg(count("*").alias("n_flights"), F.sum("delay").alias("total_delay"))
        .withColumn("flight_date", midnight.cast("date"))
    )
    week_window = (
        Window.partitionBy("origin")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.select(
        "origin",
        "flight_date",
        "n_flights",
        (col("total_delay") / col("n_flights")).alias("avg_delay"),
        (
            F.sum("total_delay").over(week_window)
            / F.sum("n_flights").over(week_window)
        ).alias("week_avg_delay"),
    )


def compute_delay_histogram(
    flights: DataFrame, low: int = -60, high: int = VERY_LONG_DELAY_MINUTES
) -> DataFrame:
    """Count flights per minute of delay, with empty bins and a running total. Outliers are clamped to the range."""
    histogram = integer_histogram(flights, "delay", low, high)
    return histogram.withColumnsRenamed({"bin": "delay_minutes", "n_rows": "n_flights"})


def compute_delay_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each origin's count of non-null delays and one ``p<percentile>`` column per percentile."""
    return integer_percentiles(
        flights, ["origin"], "delay", percentiles, count_as="n_delays"
    )


def summarize_squares_by_storage(
    flights: DataFrame, view: str = "delay_squares"
) -> DataFrame:
    """Persist the squared delays in memory, on disk and as a cached view in turn, and aggregate each copy.

    Each summary is materialized before its input is unpersisted; otherwise it would be recomputed from the source.
    """
    squares = flights.select(
        "delay", (col("delay").cast("bigint") * col("delay")).alias("square")
    )
    cache_contexts = {
        "memory": reused(squares),
        "disk": reused(squares, StorageLevel.DISK_ONLY),
        "view": cached_view(squares, view),
    }
    summaries = []
    for storage_mode, cache_context in cache_contexts.items():
        with cache_context as cached_df:
            summary = cached_df.agg(
                lit(storage_mode).alias("kept_as"),
                count("*").alias("n_rows"),
                count("square").alias("n_squares"),
                F.max("square").alias("max_square"),
                F.sum(col("square").cast("decimal(38,0)")).alias("sum_squares"),
            )
            summaries.append(materialize(summary, "square-figures"))
    return union_all(summaries)
