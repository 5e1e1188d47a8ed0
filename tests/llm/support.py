"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.sources.inline import create_dataframe

# Column names that the operators use internally.
CLASHING_NAMES = "id key part label size spans pieces words window hash score found place text_hash _salt".split()


def prose(seed: int, n_words: int, letters: str = "abcdefghijklm") -> str:
    """Generate random space-separated words from the given letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


LONG_TEXT = prose(0, 120_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "12 345 !?"),
    (5, "One"),
    (6, "a repeated row"),
    (6, "a repeated row"),
    (7, "one of two texts under an id"),
    (7, "the other text under that id"),
    (None, "a text without an id"),
    (None, None),
    (-8, "Ünïcödé İß 漢字 😀 é nul\0here"),
    (9, "x" * 3_000),
    (2**62, LONG_TEXT),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from ``(doc_id, text)`` tuples."""
    return create_dataframe(spark, list(rows), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with the column name as its literal value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})
