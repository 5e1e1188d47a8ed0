"""Tests for language identification."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when

from millrace.llm import language, queries
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, prose
from tests.support import to_multiset

# Two synthetic languages with overlapping alphabets.
LETTERS = {"front": "abcdefghijklm", "back": "aeinopqrstuvw"}


@pytest.fixture(scope="module")
def model():
    labels = list(LETTERS) * 20
    return language.fit_model(
        [prose(seed, 150, LETTERS[label]) for seed, label in enumerate(labels, 1)],
        labels,
    )


def describe(df, model):
    return (
        df.select("doc_id", "text", language.detect_language("text", model).alias("x"))
        .select("*", "x.*")
        .collect()
    )


def test_held_out_accuracy(spark, sample_dir, documents):
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(documents, "doc_id")
        .collect()
    )
    held_out = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == documents.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(held_out) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_locates_language_switch_and_predicts_dominant_language(spark, model):
    prefix = prose(100, 3_000, LETTERS["front"])
    suffix = prose(101, 7_000, LETTERS["back"])
    (row,) = describe(make_corpus(spark, [(1, f"{prefix}. {suffix}")]), model)
    assert (row.lang_pred, round(row.score, 2)) == ("back", 0.7)
    assert row.spans == [
        (0, len(prefix), "front"),
        (len(prefix) + 2, len(row.text), "back"),
    ]


def test_context_resolves_ambiguous_word(model):
    texts = [
        f"{prose(5, 4, letters)} aei {prose(6, 4, letters)}"
        for letters in LETTERS.values()
    ]
    assert [
        [span["lang"] for span in spans]
        for spans in model.describe(texts)[2].to_pylist()
    ] == [["front"], ["back"]]


def test_handles_edge_case_rows(odd, empty, model):
    rows = describe(odd, model)
    assert to_multiset(row[:2] for row in rows) == to_multiset(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in LETTERS
            if has_letter
            else (row.lang_pred, row.score, row.spans) == ("und", 0, [])
        )
    assert describe(empty, model) == []
    assert model.describe(["", "1"])[0].to_pylist() == ["und", "und"]


def test_invalid_utf8_does_not_fail_job(spark, model):
    # These bytes are deliberately invalid UTF-8.
    invalid_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'626364FF20636466' AS STRING) AS text"
    )
    assert (
        invalid_df.select(language.detect_language("text", model)["lang_pred"]).first()[
            0
        ]
        == "front"
    )


def test_filter_drops_non_alphabetic_mixed_and_excluded_language_texts(
    spark, odd, model
):
    front, back = (prose(7, 50, letters) for letters in LETTERS.values())
    df = make_corpus(
        spark,
        [
            (1, front),
            (1, front),
            (2, back),
            (3, f"{front} {back}"),
            (4, "42"),
            (5, None),
        ],
    )
    assert to_multiset(language.filter_by_language(df, model)) == to_multiset(
        [(1, front), (1, front), (2, back)]
    )
    assert to_multiset(
        language.filter_by_language(df, model, languages=["back"])
    ) == to_multiset([(2, back)])
    assert to_multiset(
        language.filter_by_language(odd, model, min_score=0)
    ) == to_multiset(odd.filter("text RLIKE '[a-z]'"))


def test_trains_on_edge_case_and_empty_tables(odd, empty):
    assert language.train(
        odd.withColumn("lang", when(col("doc_id") != 5, "only"))
    ).languages == ("only",)
    empty_model = language.train(empty.withColumn("lang", lit("en")))
    assert {(row.lang_pred, row.score) for row in describe(odd, empty_model)} == {
        ("und", 0)
    }
    assert to_multiset(language.filter_by_language(odd, empty_model)) == to_multiset(
        odd.filter("text RLIKE '[a-z]'")
    )
