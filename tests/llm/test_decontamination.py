"""Tests for detecting and removing benchmark overlaps. Benchmark items and documents are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import pmod

from millrace.llm import decontamination
from millrace.sources.inline import create_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    with_clashing_columns,
)
from tests.support import to_multiset

BENCHMARK_ITEMS = [
    (2, "One, two: THREE four"),
    (10, "two three four five"),
    (3, "Été"),
    (4, "?!"),
    (5, None),
    (None, "no id"),
]
DOCUMENTS = [
    (1, "- Zero one two\nthree four five; six. ONE two three"),
    (2, "one two four three"),
    (3, "été Été, summer"),
    (4, "with no id"),
]


@pytest.fixture(scope="module")
def items(spark):
    return with_clashing_columns(
        create_dataframe(spark, BENCHMARK_ITEMS * 2, "item_id bigint, text string")
    )


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_finds_overlaps_with_and_without_broadcast(spark, items, broadcast_limit):
    assert to_multiset(
        decontamination.find_overlaps(
            make_corpus(spark, DOCUMENTS), items, 3, broadcast_limit
        )
    ) == to_multiset(
        [
            (1, 10, 8, ["10", "2"], [(2, 6), (8, 10)]),
            (2, 4, 0, [], []),
            (3, 3, 1, ["3"], [(2, 2)]),
            (4, 3, 2, [], [(2, 3)]),
        ]
    )


def test_hash_collisions_do_not_cause_false_matches(spark, items, monkeypatch):
    original_hash = decontamination._window_hash
    monkeypatch.setattr(
        decontamination, "_window_hash", lambda *args: pmod(original_hash(*args), 2)
    )
    overlaps_df = decontamination.find_overlaps(make_corpus(spark, DOCUMENTS), items, 3)
    assert dict(overlaps_df.select("doc_id", "n_hit").collect()) == {
        1: 8,
        2: 0,
        3: 1,
        4: 2,
    }


def test_splits_words_only_on_non_alphanumeric_ascii(spark, items):
    rows = [(code, f"a{chr(code)}b") for code in [*range(170), 0x2003, 0x1F600]]
    counts_df = decontamination.find_overlaps(make_corpus(spark, rows), items).select(
        "doc_id", "n_words"
    )
    assert to_multiset(counts_df) == to_multiset(
        (code, 1 if code > 127 or text.isalnum() else 2) for code, text in rows
    )


def test_span_removal_preserves_remaining_text(spark, items):
    cleaned_df = decontamination.remove_contaminated_spans(
        make_corpus(spark, DOCUMENTS), items, 3
    )
    assert dict(cleaned_df.collect()) == {
        1: "- Zero six. ",
        2: "one two four three",
        3: "été summer",
        4: "with ",
    }


def test_handles_edge_case_rows(spark, odd):
    tail = " ".join(LONG_TEXT.split()[-12:])
    texts = [tail, "repeated row", "without an id", "the other text"]
    items_df = create_dataframe(
        spark, list(enumerate(texts)), "item_id bigint, text string"
    )
    overlaps = to_multiset(
        decontamination.find_overlaps(odd, items_df).select(
            "doc_id", "n_words", "n_hit"
        )
    )
    assert overlaps.total() == len(set(EDGE_CASE_ROWS))
    assert {
        (1, 0, 0),
        (2, 0, 0),
        (6, 3, 2),
        (7, 7, 0),
        (7, 6, 3),
        (None, 5, 3),
        (2**62, 120_000, 12),
    } < set(overlaps)

    clean_rows = to_multiset(
        row
        for row in odd.collect()
        if not any(text in (row.text or "") for text in texts)
    )
    assert to_multiset(decontamination.drop_contaminated(odd, items_df)) == clean_rows
    changed_rows = (
        to_multiset(decontamination.remove_contaminated_spans(odd, items_df))
        - clean_rows
    )
    expected = ["a ", "a ", "a text ", "under that id", LONG_TEXT.removesuffix(tail)]
    assert sorted(row[1] for row in changed_rows.elements()) == sorted(expected)


def test_handles_empty_tables(odd, empty, items):
    assert decontamination.find_overlaps(empty, items).isEmpty()
    assert to_multiset(
        decontamination.drop_contaminated(odd, items.limit(0))
    ) == to_multiset(odd)
