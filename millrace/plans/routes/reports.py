"""Reports on route summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, when

from millrace.functions.conditions import all_not_null
from millrace.functions.numbers import sum_or_zero


def compute_traffic_balance(summaries: DataFrame) -> DataFrame:
    """Sum each country's inbound, outbound and domestic flights with one scan and one shuffle."""
    destination = col("dest_country_name")
    origin = col("origin_country_name")
    country = col("country")
    directions = {
        "inbound": country != origin,
        "outbound": country != destination,
        "domestic": origin == destination,
    }
    return (
        summaries.filter(all_not_null("dest_country_name", "origin_country_name"))
        .withColumn("country", explode(array_distinct(array(destination, origin))))
        .groupBy("country")
        .agg(
            *(
                sum_or_zero(when(condition, col("flight_count"))).alias(name)
                for name, condition in directions.items()
            )
        )
    )
