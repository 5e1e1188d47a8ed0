"""Corpus datasets and their tokenizer files.

documents    doc_id, text, lang: one row per training document, with its language if known
labels       doc_id, toxic: a 0 or 1 label for a subset of documents
benchmark    item_id, text: one row per evaluation item that must be excluded from the training data
embeddings   vec_id, embedding: one row per vector
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.datasets import dataset_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, including any extra columns."""
    return spark.read.parquet(dataset_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
