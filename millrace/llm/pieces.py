"""SentencePiece encoding and decoding of whole texts, as column functions that need no shuffle.

The ids match those of the ``sentencepiece`` library, which is used here only to normalize the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from millrace.llm.batches import split_ranges_by_size, make_text_udf
from millrace.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    SentencePieceModel,
)
from millrace.llm.ragged import Ragged, RowFunctionCache
from millrace.llm.viterbi import Segmenter

_DECODE_BATCH_SIZE = 1 << 16


class SentencePieceCodec:
    """Encodes and decodes batches with the model in ``model_file``. It is built once and sent to the tasks."""

    def __init__(self, model_file: str):
        model = SentencePieceModel.load(model_file)
        self._normalizer = SentencePieceProcessor(model_proto=model.content)
        self._segment = RowFunctionCache(Segmenter(model))
        self._unknown = model.ids_of_type(UNKNOWN)[0]
        self._surfaces = Ragged.from_binary(
            pa.array(map(model.surface, range(len(model.pieces))), pa.binary())
        )
        types = np.array(model.types)
        self._is_control = types == CONTROL
        self._has_added_space = (
            np.char.startswith(model.pieces, SPACE_SYMBOL)
            & (types == NORMAL)
            & model.adds_space
        )

    def encode(self, texts: Sequence[str]) -> Ragged:
        """Encode each text as piece ids. Each distinct word, including its leading spaces, is segmented only once."""
        normalized = (
            self._normalizer.normalize(text).replace(SPACE_SYMBOL, " ")
            for text in texts
        )
        text_bytes = Ragged.from_binary(pa.array(normalized, pa.large_string()))
        is_space = text_bytes.values == ord(" ")
        is_word_start = np.zeros(len(is_space) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_bytes.offsets] = True
        words = Ragged(text_bytes.values, np.flatnonzero(is_word_start))
        return self._segment(words).joined(
            np.searchsorted(words.offsets, text_bytes.offsets)
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids to text. Control pieces are dropped, and out-of-range ids are treated as unknown."""
        return [
            text
            for span in split_ranges_by_size(ids.lengths, _DECODE_BATCH_SIZE)
            for text in self._texts(ids.rows(*span))
        ]

    def _texts(self, ids: Ragged) -> list[str]:
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(self._surfaces)),
            ids.values,
            self._unknown,
        ).astype(int)
        ids = Ragged(valid_ids, ids.offsets).keep(~self._is_control[valid_ids])
        is_nonempty = ids.lengths > 0
        prefix_lengths = np.zeros(len(ids), int)
        prefix_lengths[is_nonempty] = self._has_added_space[
            ids.values[ids.offsets[:-1][is_nonempty]]
        ]
        texts = self._surfaces.take(ids.values).joined(ids.offsets).to_strings()
        return [
            text[prefix_length:] for text, prefix_length in zip(texts, prefix_lengths)
        ]


def encode(text: Column | str, codec: SentencePieceCodec) -> Column:
    """Encode a whole text as an array of piece ids. A null or empty text yields an empty array."""
    return make_text_udf(
        lambda texts: [codec.encode(texts).to_lists()], "piece_ids array<int>"
    )(text)["piece_ids"]


def encode_documents(documents: DataFrame, codec: SentencePieceCodec) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and a ``lossless`` flag for every row, including duplicates.

    A null text is treated as empty. The round trip is lossy only if the model normalizes the text or lacks a
    character, or if the text contains U+2581, SentencePiece's own whitespace marker.
    """

    def encode_batch(texts: list[str]) -> list:
        ids = codec.encode(texts)
        return [
            ids.to_lists(),
            ids.lengths,
            [decoded == text for decoded, text in zip(codec.decode(ids), texts)],
        ]

    encoded = make_text_udf(
        encode_batch, "piece_ids array<int>, n_pieces bigint, lossless boolean"
    )("text")
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode(piece_ids: Column | str, codec: SentencePieceCodec) -> Column:
    """Decode an array of piece ids. A null or empty array yields an empty string; null ids are treated as unknown."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(codec.decode(Ragged.from_lists(batch)), pa.string())

    return arrow_udf(decode_batches, "string")(piece_ids)
