"""Tests for linking replies by their quoted text. All messages are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from millrace.llm import quotations
from millrace.sources.inline import create_dataframe
from tests.llm.support import LONG_TEXT, with_clashing_columns
from tests.support import to_multiset, settings

THREAD = [
    (1, 10, "user", "Which tent should I take? The trip is in May.\nThanks."),
    (1, 20, "user", "Has anyone seen my stove?\nThanks."),
    (
        1,
        30,
        "assistant",
        "At ten, Kim wrote:\r\n\r\n> WHICH tent\r\n> should I take?\r\n> Thanks.\r\nThe green one.",
    ),
    (
        1,
        40,
        "user",
        "It leaks.\n\n> Kim wrote:\n> > Which tent should I take? The trip is in May.\n> The green one.",
    ),
    (
        1,
        50,
        "assistant",
        "> Has anyone seen my stove?\nIn the shed.\n> Thanks.\nAny time.",
    ),
    (1, 60, "assistant", ">The trip is in May.\nThen none."),
    (
        1,
        70,
        "user",
        "> A message that is not in the archive.\n>> It leaks.\nI mended it: 2 > 1.",
    ),
    (2, 80, "user", "> The green one.\nQuoting another thread."),
]


def messages(spark, rows):
    return with_clashing_columns(
        create_dataframe(
            spark, rows, "thread_id int, position int, role string, text string"
        )
    )


def test_links_interleaved_nested_partial_and_rewrapped_quotations(spark):
    linked_df = quotations.link_replies(messages(spark, THREAD))
    assert sorted(
        linked_df.select(
            "position", "reply_to", "quote_level", "opened_at", "turn", "content"
        ).collect()
    ) == [
        (10, None, None, 10, 0, THREAD[0][3]),
        (20, None, None, 20, 0, THREAD[1][3]),
        (30, 10, 1, 10, 1, "The green one."),
        (40, 30, 1, 10, 2, "It leaks."),
        (50, 20, 1, 20, 1, "In the shed.\nAny time."),
        (60, 10, 1, 60, 0, "Then none."),
        (70, 40, 2, 10, 3, "I mended it: 2 > 1."),
        (80, None, None, 80, 0, "Quoting another thread."),
    ]
    chats = dict(
        quotations.format_chats(linked_df, turn_format="[%s] %s|")
        .select("opened_at", "chat")
        .collect()
    )
    assert len(chats) == 4
    assert (
        chats[20]
        == "[user] Has anyone seen my stove?\nThanks.|[assistant] In the shed.\nAny time.|"
    )


def test_long_conversation_is_numbered_and_split_into_parts(spark):
    chain = [(1, i, "user", f"> Message {i - 1}.\nMessage {i}.") for i in range(70)]
    parts_df = quotations.format_chats(
        quotations.link_replies(messages(spark, chain)), turns_per_part=32
    )
    actual = [
        [(turn.turn, turn.position) for turn in row.turns]
        for row in parts_df.orderBy("part").collect()
    ]
    assert actual == [
        [(i, i) for i in range(start, min(start + 32, 70))] for start in (0, 32, 64)
    ]


def test_quoted_context_disambiguates_duplicate_messages(spark):
    # Synthetic chat turns.
    story = [
        "Write a story.",
        "> Write a story.\nPart one.",
        ">> Write a story.\n> Part one.\nContinue.",
        ">> Part one.\n> Continue.\nPart two.",
        ">> Continue.\n> Part two.\nContinue.",
        ">> Part two.\n> Continue.\nPart three.",
        ">> Part one.\n> Continue.\nAnother part two.",
        "> Continue.\nAnother part three.",
    ]
    packing = [
        "Tent.",
        "Stove.",
        "Tent. Stove.",
        "Tent. Stove.",
        "Tent.",
        "Stove.",
        "> Tent. Stove.\nBoth packed.",
    ]
    rows = [
        (thread, i, "user", text)
        for thread, texts in enumerate([story, packing])
        for i, text in enumerate(texts)
    ]
    linked_df = quotations.link_replies(messages(spark, rows)).filter(
        "reply_to IS NOT NULL"
    )
    assert sorted(
        linked_df.select(
            "thread_id", "position", "reply_to", "opened_at", "turn"
        ).collect()
    ) == [
        *((0, i, i - 1, 0, i) for i in range(1, 6)),
        (0, 6, 2, 6, 0),
        (0, 7, 4, 7, 0),
        (1, 6, 3, 3, 1),
    ]


def brute_force_reply_links(thread):
    """Yield each reply's index, ``reply_to`` and ``quote_level``, given (position, {(level, sentence)}) pairs."""
    passage_counts = Counter(passage for _, passages in thread for passage in passages)
    for index, (position, passages) in enumerate(thread):
        candidates = []
        for level in (1, 2, 3):
            quoted_passages = {
                (depth - level, sentence) for depth, sentence in passages
            }
            for candidate_position, candidate_passages in thread:
                scores = [0, 0]
                for passage in quoted_passages & candidate_passages:
                    scores[passage[0] > 0] += round(10**7 / passage_counts[passage])
                if candidate_position < position and scores[0]:
                    candidates.append((-level, scores, candidate_position))
        if candidates:
            yield index, max(candidates)[2], -max(candidates)[0]


def test_links_match_brute_force_with_repeated_sentences(spark):
    # Synthetic threads with some tied positions and sentences frequent enough to span several ranges.
    rng, rows, expected = random.Random(1), [], []
    for thread_id, (num_messages, num_sentences) in enumerate(
        [(300, 3), (200, 8), (150, 40), (80, 200)]
    ):
        thread = []
        for index in range(num_messages):
            position = rng.randrange(num_messages)
            passages = {
                (level, rng.randrange(num_sentences))
                for level in range(4)
                for _ in range(rng.randrange(5))
            }
            text = "\n".join(
                f"{'>' * level}Sentence {sentence}."
                for level, sentence in sorted(passages)
            )
            thread.append((position, passages))
            rows.append((thread_id, position, str(index), text))
        expected += [
            (thread_id, str(index), *link)
            for index, *link in brute_force_reply_links(thread)
        ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        linked_df = quotations.link_replies(messages(spark, rows)).filter(
            "reply_to IS NOT NULL"
        )
    assert to_multiset(
        linked_df.select("thread_id", "role", "reply_to", "quote_level")
    ) == to_multiset(expected)


def test_edge_case_rows(spark):
    rows = [
        (None, 1, None, LONG_TEXT),
        (None, 2, "user", f"> {LONG_TEXT}\nRepeated."),
        (None, 2, "user", f"> {LONG_TEXT}\nRepeated."),
        (1, None, "user", "No position."),
        (1, 3, "user", "> No position.\n> A tie."),
        (1, 3, "user", "A tie."),
        (1, 4, "user", None),
        (1, 5, "user", ""),
    ]
    linked_df = quotations.link_replies(messages(spark, rows))
    assert to_multiset(
        linked_df.select("thread_id", "position", "reply_to", "turn", "content")
    ) == to_multiset(
        [
            (None, 1, None, 0, LONG_TEXT),
            (None, 2, 1, 1, "Repeated."),
            (1, None, None, 0, "No position."),
            (1, 3, None, 0, ""),
            (1, 3, None, 0, "A tie."),
            (1, 4, None, 0, ""),
            (1, 5, None, 0, ""),
        ]
    )
    assert (
        quotations.format_chats(linked_df)
        .filter("thread_id IS NULL")
        .first()
        .chat.startswith("<|im_start|>unknown\n")
    )


def test_empty_table(spark):
    assert quotations.format_chats(
        quotations.link_replies(messages(spark, []))
    ).isEmpty()
