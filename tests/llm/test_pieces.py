"""Tests for SentencePiece encoding and decoding, using the sentencepiece library as the reference."""

from __future__ import annotations

import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millrace.llm import pieces, queries
from millrace.llm.datasets import get_tokenizer_path
from millrace.sources.inline import create_dataframe
from tests.llm.support import EDGE_CASE_ROWS, make_corpus
from tests.support import to_multiset, get_physical_plan


@pytest.fixture(scope="module")
def codec():
    return pieces.SentencePieceCodec(get_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(queries.PIECE_MODEL))


def assert_same_as_library(codec, library, texts):
    ids = codec.encode(texts)
    expected = library.encode(texts)
    assert ids.to_lists().to_pylist() == expected
    assert codec.decode(ids) == [library.decode(row) for row in expected]


def write_unigram_model(output_dir, scores: dict[str, float]) -> str:
    """Write a synthetic SentencePiece unigram model without byte fallback and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        ("</s>", 0, 3),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    piece_fields = (
        encode_field(
            1, encode_field(1, x.encode()) + struct.pack("<BfBB", 21, score, 24, kind)
        )
        for x, score, kind in entries
    )
    (output_dir / "unigram.model").write_bytes(
        b"".join(piece_fields) + encode_field(3, encode_field(1, b"identity"))
    )
    return str(output_dir / "unigram.model")


def test_corpus_token_ids_match_library(spark, sample_dir, documents, library):
    result_df = queries.sentencepiece_ids(spark, sample_dir)
    expected = ((row.doc_id, library.encode(row.text)) for row in documents.collect())
    assert to_multiset(result_df) == to_multiset(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("on_texts(") == 1
    )


@given(st.lists(st.text() | st.text(" ▁a-\n<s>"), min_size=1, max_size=6))
@settings(deadline=None, database=None)
def test_arbitrary_text_matches_library(codec, library, texts):
    assert_same_as_library(codec, library, texts)


def test_concatenated_pieces_and_repeated_characters_match_library(codec, library):
    rng = random.Random(0)
    vocabulary = [
        library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))
    ]
    runs = [character * length for character in " -a" for length in range(1, 70)]
    assert_same_as_library(
        codec,
        library,
        ["".join(rng.choices(vocabulary, k=12)) for _ in range(3_000)] + runs,
    )


def test_unigram_model_selects_best_segmentation(tmp_path):
    rng = random.Random(1)
    vocabulary = {
        "▁",
        *"abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=i % 4 + 1))
            for i in range(90)
        ),
    }
    model_file = write_unigram_model(
        tmp_path, {piece: -rng.randrange(64, 640) / 64 for piece in sorted(vocabulary)}
    )
    texts = ["".join(rng.choices("aabbcc z", k=rng.randrange(60))) for _ in range(500)]
    assert_same_as_library(
        pieces.SentencePieceCodec(model_file),
        SentencePieceProcessor(model_file=model_file),
        texts,
    )


def test_rejects_pieces_spanning_word_boundaries(tmp_path):
    with pytest.raises(ValueError, match="across words"):
        pieces.SentencePieceCodec(write_unigram_model(tmp_path, {"a": -1, "a▁a": -1}))


def test_edge_case_rows_round_trip(spark, odd, empty, codec, library):
    expected = ((doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS)
    assert to_multiset(pieces.encode_documents(odd, codec)) == to_multiset(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )
    decoded_df = odd.select(
        "doc_id", pieces.decode(pieces.encode("text", codec), codec)
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert pieces.encode_documents(empty, codec).collect() == []
    assert (
        not pieces.encode_documents(make_corpus(spark, [(1, "a▁b")]), codec)
        .first()
        .lossless
    )


def test_decodes_edge_case_ids(spark, codec, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (None,),
        ([],),
        ([1, *word_ids, 2],),
        ([*word_ids, None],),
        ([*word_ids, 10**6],),
        ([lead_byte_id],),
    ]
    decoded_df = create_dataframe(spark, rows, "ids array<int>").select(
        pieces.decode("ids", codec)
    )
    assert [text for (text,) in decoded_df.collect()] == [
        "",
        "",
        "word",
        "word ⁇ ",
        "word ⁇ ",
        "�",
    ]
