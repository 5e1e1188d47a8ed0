"""Reconstruct chats from quotations in email or forum threads, using only built-in Spark functions.

Lines that start with ``>`` quote earlier messages, with one quote level per marker. Quoted passages are
normalized, hashed and joined to the earlier messages that contain them to find each message's parent.
Following the parent links yields conversations in which every turn replies to the previous one.

No step collects a whole thread, passage or conversation into one task: originals and votes are pre-aggregated,
the sources of a repeated passage are found with a range-partitioned as-of join, turns are numbered by pointer
jumping, and long conversations are split into parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    format_string,
    get,
    greatest,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from millrace.operators.joins import join_aggregate
from millrace.scratch import RollingCheckpoint, materialize, materialize_with_cleanup

TURNS_PER_PART = 128
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
_ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|said):\s*$"
_PASSAGE_END_PATTERN = r"[.!?]\s|\n\s*\n"
_MESSAGE_KEYS = ["thread", "message"]
_PASSAGE_KEYS = ["thread", "level", "passage"]
_VOTE_SCALE = 10**7


def _parse_lines(text: Column) -> Column:
    """Split text into lines, each with its quote ``level`` and its ``body`` without the quote prefix."""

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            level.alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    return transform(split(coalesce(text, lit("")), r"\r\n?|\n"), parse_line)


def _drop_attributions(lines: Column) -> Column:
    """Drop lines such as "Kim wrote:" when a deeper quote follows, either directly or after one blank line."""

    def is_attribution(line: Column, i: Column) -> Column:
        next_line = get(lines, i + 1)
        level_after_blank = when(
            trim(next_line["body"]) == "", get(lines, i + 2)["level"]
        )
        precedes_deeper_quote = (
            greatest(next_line["level"], level_after_blank, lit(0)) > line["level"]
        )
        return precedes_deeper_quote & line["body"].rlike(_ATTRIBUTION_PATTERN)

    return F.filter(lines, lambda line, i: ~is_attribution(line, i))


def _hash_passages(lines: Column, level: Column) -> Column:
    """Hash the sentences at one quote level, along with their per-line fragments.

    Passages are normalized to lowercase letters and digits, so rewrapped or trimmed quotes still match.
    """
    text = array_join(
        transform(lines, lambda line: when(line["level"] == level, line["body"])),
        "\n",
        "",
    )
    passages = array_union(
        split(text, _PASSAGE_END_PATTERN), split(text, rf"{_PASSAGE_END_PATTERN}|\n")
    )
    normalized = transform(
        passages, lambda passage: lower(regexp_replace(passage, r"[^\p{L}\p{N}]+", ""))
    )
    return array_distinct(
        transform(array_remove(normalized, ""), lambda passage: xxhash64(passage))
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return deduplicated messages with their keys, unquoted ``content``, and passage hashes by quote level."""
    identity_cols = [
        expr
        for name in ("position", "role", "text")
        for expr in (col(name).isNull(), col(name))
    ]
    derived_cols = {
        "thread": xxhash64("thread_id"),
        "message": xxhash64(*identity_cols),
        "lines": _parse_lines(col("text")),
    }
    df = messages.select("thread_id", "position", "role", "text").withColumns(
        derived_cols
    )
    df = df.withColumn("lines", _drop_attributions(col("lines")))
    lines = col("lines")
    unquoted_text = array_join(
        F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"
    )
    levels = transform(
        array_distinct(lines["level"]),
        lambda level: struct(
            level.alias("level"), _hash_passages(lines, level).alias("passages")
        ),
    )
    content = btrim(unquoted_text, lit(" \t\n")).alias("content")
    return df.select(
        *_MESSAGE_KEYS, "thread_id", "position", "role", content, levels.alias("levels")
    ).distinct()


def _original_struct() -> Column:
    return struct("position", "message").alias("original")


def _weight() -> Column:
    """Return a passage's vote weight, 1 / ``writers``, scaled to a nonzero integer so that sums are exact."""
    return greatest(F.round(_VOTE_SCALE / col("writers")).cast("bigint"), lit(1))


def _vote_totals() -> tuple[Column, Column]:
    """Sum the votes for an original's unquoted text and for its quoted text separately."""
    unquoted_weight = when(col("level") == 0, _weight()).otherwise(0)
    return F.sum(unquoted_weight), F.sum(_weight() - unquoted_weight)


def _candidate_score_struct(
    votes: Column, deeper_votes: Column, original: Column
) -> Column:
    return struct(
        votes.alias("votes"),
        deeper_votes.alias("deeper_votes"),
        original.alias("original"),
    )


def _find_replies(passages: DataFrame) -> DataFrame:
    """Find messages that quote an earlier message, each with its shallowest matching ``quote_level``.

    ``original`` is set only when one message wins a majority of the votes through passages unique to it.
    """
    originals = passages.filter("level = 0").groupBy("thread", "passage")
    originals = originals.agg(
        F.min(_original_struct()).alias("earliest"), count("*").alias("writers")
    )
    matches = join_aggregate(
        passages.filter("level > 0"), originals, ["thread", "passage"]
    )
    matches = matches.filter("earliest.position < position")
    unique_source = when(col("writers") == 1, col("earliest")).alias("original")
    votes = matches.groupBy(*_MESSAGE_KEYS, "position", "level", unique_source).agg(
        F.sum(_weight()).alias("votes")
    )
    majority_original = when(
        2 * F.max("votes") > F.sum("votes"), max_by("original", "votes")
    )
    levels = votes.groupBy(*_MESSAGE_KEYS, "position", "level").agg(
        majority_original.alias("original")
    )
    replies = levels.groupBy(*_MESSAGE_KEYS, "position")
    return replies.agg(
        F.min("level").alias("quote_level"),
        min_by("original", "level").alias("original"),
    )


def _asof_join_originals(
    quotes: DataFrame, sources: DataFrame, join_keys: list[str]
) -> DataFrame:
    """As-of join ``quotes`` to ``sources`` on ``join_keys``, adding the latest earlier message as ``original``.

    Unmatched rows are dropped. Range partitioning balances the rows but may split a key across partitions, so
    each partition is seeded with that key's latest source from the preceding partitions.
    """
    combined = quotes.unionByName(
        sources.select(*join_keys, "position", _original_struct()),
        allowMissingColumns=True,
    )
    # Nulls sort first, so a seed row comes first in its range and a quote precedes sources at the same position.
    sort_cols = ["position", "original"]
    partitioned = combined.repartitionByRange(
        *join_keys, *sort_cols, "message"
    ).withColumn("range", spark_partition_id())
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    partitioned = materialize(partitioned, "ranges")
    latest = F.max("original")
    preceding_ranges = (
        Window.partitionBy(*join_keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*join_keys, "range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = partitioned.groupBy(*join_keys, "range").agg(latest.alias("original"))
    seed_rows = seed_rows.withColumn("original", latest.over(preceding_ranges)).filter(
        "original IS NOT NULL"
    )
    combined = partitioned.unionByName(seed_rows, allowMissingColumns=True).withColumn(
        "original", latest.over(preceding_rows)
    )
    return combined.filter("message IS NOT NULL AND original IS NOT NULL")


def _select_best_candidates(
    candidates: DataFrame, quotes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Score each message's candidate originals on all its quoted passages and return the top score as ``best``."""
    pairs = (
        candidates.select(*_MESSAGE_KEYS, "original")
        .distinct()
        .join(quotes.drop("original"), _MESSAGE_KEYS)
    )
    matches = pairs.join(
        sources.select(*_PASSAGE_KEYS, _original_struct()), [*_PASSAGE_KEYS, "original"]
    )
    scores = matches.groupBy(*_MESSAGE_KEYS, "original").agg(
        _candidate_score_struct(*_vote_totals(), col("original")).alias("ballot")
    )
    return scores.groupBy(*_MESSAGE_KEYS).agg(F.max("ballot").alias("best"))


def _find_competing_candidates(
    initial_best: DataFrame, quotes: DataFrame, repeated_passages: DataFrame
) -> DataFrame:
    """Find originals that could outscore ``initial_best``, the best of the latest sources of a message's passages.

    A competitor gets at most the votes of its rarest passage plus those of all more frequent ones. If it contains
    them all, it is no later than the latest source of any of them. Only passages whose upper bound exceeds the
    best score need to be searched. Messages with the same ``repeated_passages`` form an equivalence class
    (``kind``) and get the same votes, so the latest one represents the class.
    """
    frequency_window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        desc("writers"), "level", "passage"
    )
    frequency_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    upper_bound = _candidate_score_struct(
        *(agg.over(frequency_window) for agg in (*_vote_totals(), F.min("original")))
    )
    quotes_to_search = (
        quotes.filter("writers > 1")
        .withColumn("ceiling", upper_bound)
        .join(initial_best, _MESSAGE_KEYS)
        .filter("ceiling > best")
    )
    passages = sort_array(collect_list(struct("level", "passage"))).alias("passages")
    class_members = (
        repeated_passages.groupBy(*_MESSAGE_KEYS, "position")
        .agg(passages)
        .withColumn("kind", xxhash64("passages"))
    )
    class_passages = class_members.select(
        "thread", "kind", inline("passages")
    ).distinct()
    candidate_classes = (
        join_aggregate(quotes_to_search, class_passages, _PASSAGE_KEYS)
        .select(*_MESSAGE_KEYS, "position", "kind")
        .distinct()
    )
    return _asof_join_originals(candidate_classes, class_members, ["thread", "kind"])


def _search_originals(replies: DataFrame, passages: DataFrame) -> DataFrame:
    """Add the highest-scoring earlier message to each reply as ``original``."""
    quotes = passages.join(replies.drop("position"), _MESSAGE_KEYS)
    # From here on, a passage's level is its quote level in the original message.
    quotes = quotes.withColumn("level", col("level") - col("quote_level")).filter(
        "level >= 0"
    )
    quotes = materialize(quotes.drop("quote_level"), "asked")
    sources = materialize(
        join_aggregate(
            passages,
            quotes.select(*_PASSAGE_KEYS).distinct(),
            _PASSAGE_KEYS,
            "left_semi",
        ),
        "written",
    )
    source_counts = sources.groupBy(*_PASSAGE_KEYS).agg(count("*").alias("writers"))
    quotes = materialize(
        join_aggregate(
            _asof_join_originals(quotes, sources, _PASSAGE_KEYS),
            source_counts,
            _PASSAGE_KEYS,
        ),
        "latest",
    )
    initial_best = materialize(
        _select_best_candidates(quotes, quotes, sources), "leaders"
    )
    competitors = _find_competing_candidates(
        initial_best,
        quotes,
        join_aggregate(sources, source_counts.filter("writers > 1"), _PASSAGE_KEYS),
    )
    scores = initial_best.unionByName(
        _select_best_candidates(competitors, quotes, sources)
    )
    return replies.join(
        scores.groupBy(*_MESSAGE_KEYS).agg(F.max("best")["original"].alias("original")),
        _MESSAGE_KEYS,
    )


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Return each reply's ``parent``, the parent's position as ``reply_to``, and the ``quote_level``."""
    passages = parsed.filter(col("position").isNotNull()).select(
        *_MESSAGE_KEYS, "position", inline("levels")
    )
    passages = passages.select(
        *_MESSAGE_KEYS, "position", "level", explode("passages").alias("passage")
    )
    replies = materialize(_find_replies(passages), "quoting")
    unresolved = replies.filter("original IS NULL").drop("original")
    if not unresolved.isEmpty():
        replies = replies.filter("original IS NOT NULL").unionByName(
            _search_originals(unresolved, passages)
        )
    parent = col("original.message").alias("parent")
    reply_to = col("original.position").alias("reply_to")
    return replies.select(*_MESSAGE_KEYS, "position", parent, reply_to, "quote_level")


def _number_turns(parents: DataFrame) -> DataFrame:
    """For each first reply, find the ``head`` of its chain of first replies and its distance from it, ``turn``.

    Uses pointer jumping: each iteration doubles the distance covered. No two messages ever point to the same one.
    """
    replies_by_parent = parents.groupBy(
        "thread", col("parent").alias("head"), col("reply_to").alias("opened_at")
    )
    chains = replies_by_parent.agg(
        F.min(struct("position", "message"))["message"].alias("message")
    )
    checkpoint = RollingCheckpoint("chains")
    chains = checkpoint.advance(
        chains.withColumns({"turn": lit(1).cast("bigint"), "done": lit(False)})
    )
    while not chains.filter("NOT done").isEmpty():
        next_hop = struct("head", "opened_at", "turn", "done").alias("ahead")
        next_hop = chains.select("thread", col("message").alias("head"), next_hop)
        updated = chains.filter("NOT done").join(next_hop, ["thread", "head"], "left")
        updated = updated.withColumns(
            {
                "head": coalesce("ahead.head", "head"),
                "opened_at": coalesce("ahead.opened_at", "opened_at"),
                "turn": col("turn") + coalesce("ahead.turn", lit(0)),
                "done": coalesce("ahead.done", lit(True)),
            }
        )
        chains = checkpoint.advance(
            chains.filter("done").unionByName(updated.drop("ahead"))
        )
    return chains.drop("done")


def link_replies(messages: DataFrame) -> DataFrame:
    """Assign each message (``thread_id``, ``position``, ``role``, ``text``) to a conversation and strip its quotes.

    ``position`` is a number or timestamp that orders a thread. A message's parent is the earlier message in its
    thread that it quotes at the shallowest level. Multiple candidates are ranked by matching passages, each
    weighted inversely to the number of messages that contain it; then by how well their own quotes match the
    deeper levels, weighted the same way; then by recency. The first reply to a message continues its
    conversation. Any later reply, and any message without a parent, starts a new one.

    The result has ``thread_id``, ``conversation`` (a key within the thread), ``opened_at`` (the position of its
    first message), a zero-based ``turn``, ``position``, ``role``, ``content``, ``reply_to`` and ``quote_level``.
    Null text is treated as empty, and duplicate rows are removed. Null thread ids form one thread. A message
    with a null position has no parent and no replies.
    """

    def build_conversations() -> DataFrame:
        parsed = materialize(_parse_messages(messages), "messages")
        parents = materialize(_resolve_parents(parsed), "parents")
        linked = parsed.join(parents.drop("position"), _MESSAGE_KEYS, "left").join(
            _number_turns(parents), _MESSAGE_KEYS, "left"
        )
        return linked.select(
            "thread_id",
            coalesce("head", "message").alias("conversation"),
            coalesce("opened_at", "position").alias("opened_at"),
            coalesce("turn", lit(0)).alias("turn"),
            *("position", "role", "content", "reply_to", "quote_level"),
        )

    return materialize_with_cleanup(
        messages.sparkSession, "replies", build_conversations
    )


def format_chats(
    linked: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    turn_format: str = TURN_FORMAT,
) -> DataFrame:
    """Group the output of ``link_replies`` into one row per conversation ``part`` of up to ``turns_per_part`` turns.

    ``turns`` lists the messages in reply order, and ``chat`` renders each one's role and content with
    ``turn_format``. A null role is rendered as ``unknown``.
    """
    part = floor(col("turn") / turns_per_part).alias("part")
    turn_struct = struct("turn", "position", "reply_to", "role", "content")
    parts = linked.groupBy("thread_id", "conversation", "opened_at", part)
    parts = parts.agg(sort_array(collect_list(turn_struct)).alias("turns"))
    rendered = transform(
        "turns",
        lambda turn: format_string(
            turn_format, coalesce(turn["role"], lit("unknown")), turn["content"]
        ),
    )
    return parts.withColumn("chat", array_join(rendered, ""))
