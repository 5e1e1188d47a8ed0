"""Round-trip tests for token files and their variable-byte encoding."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import queries, varbyte
from millrace.llm.datasets import get_tokenizer_path
from millrace.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))


def expected_stream(rows, tokenizer, end_id: int) -> list[tuple]:
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    encoded.sort(key=lambda row: (row[0] is not None, row[0] or 0, len(row[1])))
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
@settings(deadline=None, database=None)
def test_varbyte_round_trip(numbers):
    assert (
        varbyte.decode(
            *varbyte.encode(np.array(numbers, np.uint32)), len(numbers)
        ).tolist()
        == numbers
    )


def test_varbyte_control_and_data_bytes():
    control, data = varbyte.encode(np.array([7, 0x0102, 0x030405, 0x06070809]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00],
        [7, 2, 1, 5, 4, 3, 9, 8, 7, 6],
    )


FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x01", "\x1c", "\xa0", "́", "̌", "'s", "J", "Σ", ".", "<|endoftext|>"]
)


@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=4
    )
)
@settings(deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoder = TextEncoder(tokenizer)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.by_words and encoder(pa.array(texts)).to_lists().to_pylist() == expected
    )


def test_token_stream_is_ordered_by_doc_id(spark, sample_dir, documents, tokenizer):
    stream = expected_stream(documents.select("doc_id", "text").collect(), tokenizer, 1)
    expected = ((*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in stream)
    assert to_multiset(queries.token_stream(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.WORD_TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip(spark, odd, tmp_path, name, end_id):
    output_dir = tmp_path / "token files"
    write_token_files(odd, str(output_dir), get_tokenizer_path(name), end_id)
    stream = expected_stream(
        EDGE_CASE_ROWS, Tokenizer.from_file(get_tokenizer_path(name)), end_id
    )
    assert to_multiset(read_token_files(spark, str(output_dir))) == to_multiset(stream)

    counts = Counter(token_id for row in stream for token_id in row[3])
    ranking = np.fromfile(output_dir / "ranking.bin", "<u4").tolist()
    assert ranking[: len(counts)] == sorted(
        counts, key=lambda token_id: (-counts[token_id], token_id)
    )
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.tok"))
        < 1.7 * counts.total()
    )


def test_ignores_orphan_files_and_detects_corruption(spark, odd, tmp_path):
    output_dir = tmp_path / "tokens"
    args = (get_tokenizer_path(queries.WORD_TOKENIZER), 1)
    write_token_files(odd, str(output_dir), *args)
    with pytest.raises(FileExistsError):
        write_token_files(odd, str(output_dir), *args)
    file = min(output_dir.glob("*.tok"))
    # Simulate an orphan file from a failed task attempt, then a truncated file.
    (output_dir / "lost-attempt.tok").write_bytes(file.read_bytes())
    assert read_token_files(spark, str(output_dir)).count() == len(EDGE_CASE_ROWS)
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_table(spark, empty, tmp_path):
    write_token_files(
        empty, str(tmp_path / "none"), get_tokenizer_path(queries.WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
