"""Token file format. A file is a sequence of blocks, each containing complete documents.

All integers are little-endian. The block layout is:

    header    ``MRTK``, then 32-bit integers: document count, count of documents with a null id (stored
              first), control byte count, data byte count, and the CRC-32 of the block body
    doc ids   64 bits each
    lengths   tokens per document, 32 bits each
    control   the control bytes of the tokens' frequency ranks (see ``varbyte``)
    data      the corresponding data bytes

A separate ranking file lists the token ids by descending frequency, 32 bits each. Training
code needs only this module, ``varbyte`` and numpy to read both.
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO, NamedTuple

import numpy as np

from millrace.llm import varbyte

_MAGIC = b"MRTK"
_HEADER_FORMAT = "<4s5I"


class TokenBlock(NamedTuple):
    """Consecutive documents: their ids, the number of leading null ids, their lengths and concatenated tokens."""

    doc_ids: np.ndarray
    n_without_id: int
    lengths: np.ndarray
    token_ids: np.ndarray


def serialize_block(block: TokenBlock, rank_of_id: np.ndarray) -> bytes:
    """Serialize a block to its on-disk format."""
    control, data = varbyte.encode(rank_of_id.take(block.token_ids))
    body = b"".join(
        map(
            np.ndarray.tobytes,
            (block.doc_ids.astype("<i8"), block.lengths.astype("<u4"), control, data),
        )
    )
    counts = len(block.doc_ids), block.n_without_id, len(control), len(data)
    return struct.pack(_HEADER_FORMAT, _MAGIC, *counts, zlib.crc32(body)) + body


def read_block(file: BinaryIO, ranking: np.ndarray) -> TokenBlock:
    """Read the block at the current file position. Raise ``ValueError`` if it is corrupt or truncated."""
    header = file.read(struct.calcsize(_HEADER_FORMAT))
    if len(header) < struct.calcsize(_HEADER_FORMAT) or not header.startswith(_MAGIC):
        raise ValueError("no token block starts here")
    _, n_documents, n_without_id, n_control, n_data, checksum = struct.unpack(
        _HEADER_FORMAT, header
    )
    section_ends = np.cumsum([8 * n_documents, 4 * n_documents, n_control, n_data])
    body = file.read(int(section_ends[-1]))
    if zlib.crc32(body) != checksum:
        raise ValueError("a token block is damaged")
    doc_ids, lengths, control, data = np.split(
        np.frombuffer(body, np.uint8), section_ends[:-1]
    )
    lengths = lengths.view("<u4").astype(np.int64)
    return TokenBlock(
        doc_ids.view("<i8"),
        n_without_id,
        lengths,
        ranking.take(varbyte.decode(control, data, lengths.sum())),
    )
