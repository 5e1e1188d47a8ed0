"""Row-level transformations and validation for blog posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    col,
    concat,
    desc,
)

from millrace.functions.arrays import sorted_set
from millrace.functions.conditions import null_column_names
from millrace.functions.cubes import cube
from millrace.functions.dates import parse_short_us_date
from millrace.functions.user import register_scalar_udf
from millrace.operators.quality import LoadResult, load_with_quarantine

BIG_HITTER_THRESHOLD = 10_000
REQUIRED_FIELDS = ("first_name", "last_name", "published_on", "hits")


def is_big_hitter() -> Column:
    """Return whether a post has more than ``BIG_HITTER_THRESHOLD`` hits."""
    return col("hits") > BIG_HITTER_THRESHOLD


def enrich_posts(posts: DataFrame) -> DataFrame:
    """Add doubled hits, a ``big_hitter`` flag and an author ID, and sort by post ID descending."""
    return posts.withColumns(
        {
            "double_hits": col("hits").cast("bigint") * 2,
            "big_hitter": is_big_hitter(),
            "authors_id": concat(
                "first_name", "last_name", col("post_id").cast("string")
            ),
        }
    ).orderBy(desc("post_id"))


def campaign_sets(posts: DataFrame) -> DataFrame:
    """Return each post's sorted, distinct campaigns with a count, a pipe-delimited string and a newsletter flag."""
    return posts.select(
        "post_id", sorted_set(col("campaigns")).alias("campaign_set")
    ).withColumns(
        {
            "n_campaigns": array_size("campaign_set"),
            "campaign_text": array_join("campaign_set", "|"),
            "in_newsletter": array_contains("campaign_set", "newsletter"),
        }
    )


def cubed_hits(posts: DataFrame) -> DataFrame:
    """Register ``cube`` as the Python UDF ``cubed`` and apply it to each post's hits in SQL."""
    spark = posts.sparkSession
    register_scalar_udf(spark, "cubed", cube, "bigint")
    return spark.sql(
        "SELECT post_id, hits, cubed(hits) AS hits_cubed FROM {posts}", posts=posts
    )


def load_valid_posts(
    posts: DataFrame, path: str, mode: str = "errorifexists"
) -> LoadResult:
    """Write posts that have all required fields, and quarantine the rest with their missing field names.

    A malformed or invalid publication date counts as missing.
    """
    validated_df = (
        posts.withColumn("published_on", parse_short_us_date(col("published")))
        .withColumn("missing_fields", null_column_names(*REQUIRED_FIELDS))
        .withColumn("is_valid", col("missing_fields") == "")
    )
    return load_with_quarantine(validated_df, col("is_valid"), path, mode)
