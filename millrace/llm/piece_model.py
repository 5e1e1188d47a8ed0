"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_SYMBOL = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


@dataclass(frozen=True)
class SentencePieceModel:
    """A model's pieces, scores and types, indexed by piece id, and its encoding settings."""

    content: bytes
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    is_bpe: bool
    adds_space: bool

    @classmethod
    def load(cls, model_file: str) -> SentencePieceModel:
        """Load a unigram or BPE model whose pieces do not span words. Raise ``ValueError`` for unsupported models."""
        content = Path(model_file).read_bytes()
        fields = list(_fields(content))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        pieces = tuple(entry[1].decode() for entry in entries)
        scores = tuple(
            struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
        )
        types = tuple(entry.get(3, NORMAL) for entry in entries)
        model_type = trainer_spec.get(3, UNIGRAM)
        if model_type not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(types):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL)
            for piece, piece_type in zip(pieces, types)
            if piece_type == NORMAL
        ):
            raise ValueError("pieces that reach across words are not supported")
        return cls(
            content,
            pieces,
            scores,
            types,
            model_type == BPE,
            bool(normalizer_spec.get(3, True)),
        )

    def ids_of_type(self, target_type: int) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id
            for piece_id, piece_type in enumerate(self.types)
            if piece_type == target_type
        ]

    def surface(self, piece_id: int) -> bytes:
        """Return a piece's surface form: the bytes it decodes to."""
        piece = self.pieces[piece_id]
        piece_type = self.types[piece_id]
        if piece_type == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return (
            {UNKNOWN: " ⁇ ", CONTROL: ""}
            .get(piece_type, piece.replace(SPACE_SYMBOL, " "))
            .encode()
        )
