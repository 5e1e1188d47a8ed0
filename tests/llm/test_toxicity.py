"""Tests for toxic span detection and toxicity scoring."""

from __future__ import annotations

import os
from functools import partial
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import lit

from millrace.llm import queries, toxicity
from millrace.llm.datasets import load
from millrace.sources.inline import create_dataframe
from tests.llm import support
from tests.llm.support import LONG_TEXT, make_corpus
from tests.support import to_multiset

# Synthetic words that stand in for real insults.
INSULTS = ("zorpwit", "nurtzoy", "quonstur")

prose = partial(support.prose, letters=ascii_lowercase)


def make_toxic_text(seed: int) -> str:
    return f"{prose(seed, 20)} {INSULTS[seed % 3]} {prose(-seed - 999, 20)} {INSULTS[(seed + 1) % 3]}"


TEXTS = [make_toxic_text(seed) for seed in range(1, 41)] + [
    prose(seed, 42) for seed in range(41, 161)
]
TOXIC_LABELS = [True] * 40 + [False] * 120


@pytest.fixture(scope="module")
def model():
    return toxicity.fit_model(TEXTS, TOXIC_LABELS)


def get_toxic_spans(model, text: str) -> list[str]:
    return [
        text[span["start"] : span["end"]]
        for span in model.describe([text])[1][0].as_py()
    ]


def test_held_out_precision_and_recall(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = to_multiset(scored_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_spans_are_learned_from_document_labels(model):
    text = f"😀 {prose(500, 15)}, ZORPWIT! {prose(501, 15)} nurtzoy quonstur."
    assert get_toxic_spans(model, text) == ["ZORPWIT", "nurtzoy quonstur"]
    toxic_score, clean_score = model.describe([text, prose(502, 33)])[0]
    assert toxic_score > 0.9 and clean_score < 0.1


def test_detects_span_at_end_of_long_text(model):
    assert get_toxic_spans(model, f"{LONG_TEXT} zorpwit") == ["zorpwit"]


def test_training_on_toxic_near_duplicates_does_not_flag_benign_words():
    near_duplicates = [
        f"{make_toxic_text(1)} {prose(seed, 1)}" for seed in range(200, 240)
    ]
    assert (
        get_toxic_spans(
            toxicity.fit_model(TEXTS + near_duplicates, TOXIC_LABELS + [True] * 40),
            prose(1, 20),
        )
        == []
    )


def test_annotated_spans_override_inferred_spans(spark):
    annotations = [
        (
            [(text.index("zorpwit"), text.index("zorpwit") + 7), None]
            if "zorpwit" in text
            else []
        )
        for text in TEXTS
    ]
    schema = "doc_id bigint, toxic int, marked array<struct<start: int, end: int>>"
    labels_df = create_dataframe(
        spark,
        [(i, int(bool(spans)), spans) for i, spans in enumerate(annotations)],
        schema,
    )
    trained_model = toxicity.train(
        make_corpus(spark, enumerate(TEXTS)), labels_df, spans="marked"
    )
    assert get_toxic_spans(trained_model, f"nurtzoy {prose(9, 5)} zorpwit") == [
        "zorpwit"
    ]


def test_edge_case_rows_are_non_toxic_and_pass_filter_unchanged(
    spark, odd, empty, model
):
    mixed_df = odd.unionByName(
        make_corpus(spark, [(20, make_toxic_text(300))] * 2), allowMissingColumns=True
    )
    assert to_multiset(toxicity.drop_toxic(mixed_df, model)) == to_multiset(odd)
    assert to_multiset(
        odd.filter("doc_id BETWEEN 1 AND 4").select(
            toxicity.score_toxicity("text", model)
        )
    ) == {((0, ()),): 4}
    assert toxicity.drop_toxic(empty, model).isEmpty()


@pytest.mark.parametrize("label", [None, 0, 1])
def test_null_or_single_class_labels_produce_zero_scores(odd, label):
    degenerate_model = toxicity.train(
        odd, odd.withColumn("toxic", lit(label).cast("int"))
    )
    assert set(
        to_multiset(odd.select(toxicity.score_toxicity("text", degenerate_model)))
    ) == {((0, ()),)}
