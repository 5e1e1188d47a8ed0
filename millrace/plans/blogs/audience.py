"""Blog aggregations by author, state, campaign and channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    broadcast,
    col,
    count,
    count_if,
    explode,
    posexplode,
)

from millrace.functions.arrays import distinct_non_null
from millrace.functions.conditions import all_not_null, is_true
from millrace.operators.aggregates import mean_by
from millrace.operators.ranking import top_ranks
from millrace.plans.blogs.posts import is_big_hitter
from millrace.sources.inline import create_dataframe

WRITER_KEYS = ("first_name", "last_name")

CHANNEL_SCHEMA = "channel STRING NOT NULL, campaigns ARRAY<STRING> NOT NULL"
# The marketing channels and the campaigns that belong to each.
CHANNELS = (
    ("social", ["microblog", "forum", "jobsite"]),
    ("media", ["podcast", "video", "webinar"]),
    ("direct", ["newsletter", "webinar"]),
)


def mean_age_by_first_name(authors: DataFrame) -> DataFrame:
    """Return the count and mean of non-null ages for each first name."""
    return mean_by(authors, ["first_name"], "age", count_as="n_ages", mean_as="avg_age")


def hits_by_state(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Aggregate posts and hits by state, counting a post in every state where its author's name is registered.

    Posts are pre-aggregated and authors deduplicated, so prolific authors and common names do not skew the join.
    """
    metrics = {
        "n_posts": count("*"),
        "n_big_hitters": count_if(is_big_hitter()),
        "total_hits": F.sum("hits"),
    }
    author_totals_df = posts.groupBy(*WRITER_KEYS).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    author_states_df = authors.select(*WRITER_KEYS, "state_code").distinct()
    return (
        author_totals_df.join(author_states_df, list(WRITER_KEYS))
        .groupBy("state_code")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def top_writers_by_campaign(posts: DataFrame, n: int = 3) -> DataFrame:
    """Return the authors with the ``n`` highest hit totals in each campaign, including ties."""
    totals_df = (
        posts.filter(all_not_null(*WRITER_KEYS, "hits"))
        .withColumn("campaign", explode(distinct_non_null(col("campaigns"))))
        .groupBy("campaign", *WRITER_KEYS)
        .agg(count("*").alias("n_posts"), F.sum("hits").alias("total_hits"))
    )
    return top_ranks(totals_df, ["campaign"], "total_hits", n, rank_as="hits_rank")


def hits_by_channel(
    posts: DataFrame, channel_rows: Sequence[Sequence] = CHANNELS
) -> DataFrame:
    """Aggregate posts and hits for each ``(channel, campaigns)`` row in ``channel_rows``.

    A post counts once per channel with which it shares any campaign. It is attributed to the first
    matching campaign in the channel's list, which avoids a shuffle to deduplicate the matches.
    """
    channels_df = create_dataframe(posts.sparkSession, channel_rows, CHANNEL_SCHEMA)
    if len({row[0] for row in channel_rows}) < len(channel_rows):
        raise ValueError("each channel may be listed only once")
    lookup_df = channels_df.select(
        "*", posexplode("campaigns").alias("position", "campaign")
    ).select(
        "channel",
        "campaign",
        F.slice("campaigns", 1, col("position")).alias("listed_earlier"),
    )
    # The lookup is safe to broadcast: it comes from inline rows and does not grow with the data.
    totals_df = (
        posts.select(
            "hits", "campaigns", explode(array_distinct("campaigns")).alias("campaign")
        )
        .join(broadcast(lookup_df), "campaign")
        .filter(~is_true(arrays_overlap("campaigns", "listed_earlier")))
        .groupBy("channel")
        .agg(count("*").alias("n_posts"), F.sum("hits").alias("total_hits"))
    )
    return channels_df.select("channel").join(totals_df, "channel", "left").fillna(0)
