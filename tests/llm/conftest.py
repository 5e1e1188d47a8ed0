"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from millrace.llm.datasets import load
from millrace.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, with_clashing_columns


@pytest.fixture(scope="session")
def documents(spark, sample_dir) -> DataFrame:
    """Load a realistic sample corpus."""
    return load(spark, sample_dir, "documents")


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    """Return a corpus with nulls, empty and very long texts, duplicate rows and IDs, and clashing column names."""
    return materialize(
        with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS)).coalesce(3), "odd"
    )


@pytest.fixture(scope="session")
def empty(odd) -> DataFrame:
    """Return an empty DataFrame with the same schema as ``odd``."""
    return materialize(odd.limit(0), "empty")
