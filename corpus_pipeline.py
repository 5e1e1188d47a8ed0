"""Corpus preprocessing pipeline: toxicity and language filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the other datasets, and processes
the full output of the previous stage. All stages but the last filter ``docs`` without modifying its rows.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import decontamination, language, pieces, similarity, toxicity
from millrace.llm.datasets import load, get_tokenizer_path
from millrace.llm.queries import PIECE_MODEL
from millrace.scratch import materialize_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Keeps texts without words; no-op without labels."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, load(spark, sf_dir, "labels"))
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no dominant language among those in ``lang``."""
    return language.filter_by_language(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest ``doc_id``. Rows without an id or words are kept."""
    return similarity.deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` dataset. Texts without words are kept."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids, with a round-trip check. Null and empty texts have no tokens."""
    return pieces.encode_documents(
        docs, pieces.SentencePieceCodec(get_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset, materializing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
