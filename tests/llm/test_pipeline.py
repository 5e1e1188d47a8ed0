"""Tests for the corpus pipeline, using injected documents and edge-case tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from millrace.llm.datasets import load
from millrace.scratch import materialize
from millrace.sources.inline import create_dataframe
from tests.llm.support import make_corpus
from tests.support import to_multiset


def test_each_stage_removes_its_injected_documents_and_keeps_most_others(
    spark, sample_dir, documents
):
    clean_df = documents.join(
        load(spark, sample_dir, "labels").filter("toxic = 0 AND quality = 1"), "doc_id"
    )
    original = (
        clean_df.filter("lang = 'en' AND n_chars BETWEEN 1500 AND 2500")
        .orderBy("doc_id")
        .first()
        .text
    )
    words = original.split()
    item_text = (
        load(spark, sample_dir, "benchmark").orderBy(length("text")).first().text
    )
    # Synthetic documents, keyed by the stage that must remove them.
    injected_by_stage = {
        "toxicity": {
            10_001: " ".join(words[::3])
            + " idiot, the stupid and worthless of scum to moron"
        },
        "language": {10_002: "1234 5678", 10_003: None},
        "near_duplicates": {10_004: original, 10_005: f"{original.upper()} the"},
        "decontamination": {10_006: f"{' '.join(reversed(words))} {item_text}"},
    }
    injected_df = make_corpus(
        spark, (row for rows in injected_by_stage.values() for row in rows.items())
    )
    df = materialize(
        documents.unionByName(injected_df, allowMissingColumns=True), "planted"
    )
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        input_rows, df = to_multiset(df), materialize(
            run_stage(spark, df, sample_dir), name
        )
        removed_ids = {row[0] for row in input_rows - to_multiset(df)}
        assert df.dtypes == documents.dtypes and to_multiset(df) < input_rows
        assert {doc_id for doc_id in removed_ids if doc_id > 10_000} == set(
            injected_by_stage[name]
        )
        assert len(removed_ids) < 0.15 * len(input_rows)
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, df, sample_dir)
    assert to_multiset(
        encoded_df.filter("lossless AND n_pieces > 0").select("doc_id")
    ) == to_multiset(df.select("doc_id"))


@pytest.mark.parametrize(
    ("fixture", "kept"), [("odd", [5, 6, 6, 7, 7, None, -8, 9, 2**62]), ("empty", [])]
)
def test_runs_on_edge_case_and_empty_tables(spark, tmp_path, request, fixture, kept):
    docs_df = request.getfixturevalue(fixture)
    tables = {
        "documents": docs_df.withColumn("lang", when(col("doc_id") > 5, "en")),
        "labels": docs_df.select("doc_id", when(col("doc_id") > 5, 0).alias("toxic")),
        "benchmark": create_dataframe(
            spark, [(None, None), (1, "")], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
    ) == to_multiset((doc_id,) for doc_id in kept)
