"""Entry points that run the blog reports against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.blogs import audience, posts
from millrace.scratch import scratch_path
from millrace.sources.datasets import load


def blog_post_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with doubled hits, a ``big_hitter`` flag and an author ID, by post ID descending."""
    return posts.enrich_posts(load(spark, data_dir, "blog_posts"))


def blog_campaign_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sort each post's campaigns."""
    return posts.campaign_sets(load(spark, data_dir, "blog_posts"))


def blog_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid posts, quarantine invalid ones, and return each post's validation result."""
    load_result = posts.load_valid_posts(
        load(spark, data_dir, "blog_posts"), scratch_path(spark, "posts")
    )
    return load_result.all_rows().select(
        "post_id", "published_on", "missing_fields", "is_valid"
    )


def cube_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube each post's hits with a Python UDF called from SQL."""
    return posts.cubed_hits(load(spark, data_dir, "blog_posts"))


def mean_age_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean author age for each first name."""
    return audience.mean_age_by_first_name(load(spark, data_dir, "authors"))


def author_state_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts and hits by the author's state."""
    return audience.hits_by_state(
        load(spark, data_dir, "blog_posts"), load(spark, data_dir, "authors")
    )


def campaign_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three authors by total hits in each campaign."""
    return audience.top_writers_by_campaign(load(spark, data_dir, "blog_posts"))


def campaign_inline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts and hits for the social, media and direct channels."""
    return audience.hits_by_channel(load(spark, data_dir, "blog_posts"))
