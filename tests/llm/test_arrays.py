"""Tests for ragged arrays, the row cache and size-based batching."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.batches import split_ranges_by_size
from millrace.llm.ragged import Ragged, RowFunctionCache

TEXTS = st.lists(st.text("abé😀", max_size=3), max_size=12)


@given(st.lists(TEXTS, max_size=4), st.integers(0, 12))
@settings(deadline=None, database=None)
def test_cache_capacity_does_not_affect_results(batches, capacity):
    cache = RowFunctionCache(
        lambda rows: Ragged(np.repeat(rows.values, 2), rows.offsets * 2), capacity
    )
    for texts in batches:
        actual = cache(Ragged.from_strings(texts)).to_lists().to_pylist()
        assert actual == [
            [ord(character) for character in text for _ in range(2)] for text in texts
        ]


def test_cache_computes_each_distinct_row_once():
    batch_sizes = []
    cache = RowFunctionCache(lambda rows: batch_sizes.append(len(rows)) or rows)
    cache(Ragged.from_strings(["a", "b", "a"]))
    cache(Ragged.from_strings(["b", "c", "c"]))
    assert batch_sizes == [2, 1]


def test_from_binary_handles_sliced_arrow_arrays():
    rows = Ragged.from_binary(pa.array(["skipped", "ab", None, "", "é"])[1:])
    assert rows.to_strings() == ["ab", "", "", "é"]
    assert rows.sums(np.ones(4, int)).tolist() == [2, 0, 0, 2]


def test_hashes_depend_on_order_and_length():
    assert len(set(Ragged.from_strings(["ab", "ba", "ab\0", "", "\0"]).hashes())) == 5


def test_ranges_respect_size_limit_and_isolate_oversized_rows():
    assert list(split_ranges_by_size(np.array([3, 3, 3, 20, 1]), 6)) == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]
