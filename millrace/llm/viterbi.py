"""Batch subword segmentation using a vectorized Viterbi search.

Words of equal length are stacked into a matrix and processed one character per step. Each step looks up
the hashes of all substrings ending at that position in the sorted piece keys, and records a backpointer
to the highest-scoring candidate.

For a unigram model, the best path is the encoding. A BPE model's scores are merge priorities instead,
and its encoding is the unique path on which every adjacent pair of pieces is also the BPE encoding of
its own text. Masking all other transitions makes the same search return exactly that path.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from millrace.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    SentencePieceModel,
)
from millrace.llm.ragged import Ragged, find_sorted, ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20
_UNKNOWN_PENALTY = 10
_LONG_WORD_THRESHOLD = 32


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).view(np.int64)


def _bigrams(code_points: np.ndarray) -> np.ndarray:
    return code_points[:-1].astype(np.int64) << 21 | code_points[1:]


class PieceHashIndex:
    """Index of normal pieces, keyed by a polynomial hash of their code points."""

    def __init__(self, model: SentencePieceModel):
        pieces = Ragged.from_strings(model.pieces)
        normal_ids = np.array(model.ids_of_type(NORMAL))
        powers = _HASH_MULTIPLIER ** np.arange(
            pieces.lengths.max() + 1, dtype=np.uint64
        )
        exponents = pieces.lengths[pieces.owners()] - pieces.positions()
        self.hashes = pieces.sums((pieces.values + 1) * powers[exponents])
        self.shifts = powers[pieces.lengths]
        self.longest = int(pieces.lengths[normal_ids].max())
        self.bigrams = np.unique(_bigrams(pieces.values)[pieces.positions()[1:] > 0])
        self._ids = np.append(normal_ids[np.argsort(self.hashes[normal_ids])], -1)
        self._keys = self.hashes[self._ids[:-1]]
        self._occupied = (
            np.bincount(_hash_slots(self._keys), minlength=1 << _TABLE_BITS) > 0
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1. A prefilter on leading bits skips the search for most misses."""
        ids = np.full(hashes.size, -1)
        flat_hashes = hashes.ravel()
        candidates = np.flatnonzero(self._occupied[_hash_slots(flat_hashes)])
        ids[candidates] = self._ids[find_sorted(self._keys, flat_hashes[candidates])]
        return ids.reshape(hashes.shape)


class MergeRules:
    """Determines which BPE pieces can be adjacent, based on each piece's merge sequence in isolation."""

    def __init__(self, model: SentencePieceModel, keys: PieceHashIndex):
        ids = {
            model.pieces[piece_id]: piece_id for piece_id in model.ids_of_type(NORMAL)
        }
        scores = {piece: model.scores[ids[piece]] for piece in ids}
        shape = (len(model.pieces), keys.longest)
        # Indexed by (piece id, merges applied): the first symbol, last symbol and score of the next merge.
        self._first, self._last = np.zeros((2, *shape), np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self.reachable = np.zeros(len(model.pieces), bool)
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step], self._last[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                merge_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._next_score[piece_id, step], pos = best_score, merge_scores.index(
                    best_score
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.reachable[piece_id] = len(symbols) == 1
        self._keys = keys
        self._scores = np.array([*model.scores, -np.inf], np.float32)
        self._decided: np.ndarray | None = None

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order, returning True where no merge crosses their boundary."""
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), int)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            last = self._last[left_idx]
            first = self._first[right_idx]
            merged = self._keys.find(
                self._keys.hashes[last] * self._keys.shifts[first]
                + self._keys.hashes[first]
            )
            cross = self._scores[merged]
            left_next = self._next_score[left_idx]
            right_next = self._next_score[right_idx]
            is_valid[active] = (cross <= left_next) | (cross < right_next)
            left_step[active] += left_next >= right_next
            right_step[active] += left_next < right_next
            active = active[
                is_valid[active] & (np.maximum(left_next, right_next) > -np.inf)
            ]
        return is_valid

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's text as that same pair of pieces. Uses a fixed-size cache."""
        if self._decided is None:
            self._decided = np.full(1 << _TABLE_BITS, -1)
        pairs = left << 31 | right
        slots = _hash_slots(pairs.view(np.uint64) * _HASH_MULTIPLIER)
        cached = self._decided[slots]
        miss = np.flatnonzero(cached >> 1 != pairs)
        if len(miss):
            self._decided[slots[miss]] = cached[miss] = pairs[miss] << 1 | self._replay(
                left[miss], right[miss]
            )
        return cached & 1 == 1


class Segmenter:
    """Encodes normalized words, given as rows of UTF-8 bytes with unescaped spaces, into rows of piece ids."""

    def __init__(self, model: SentencePieceModel):
        self._keys = PieceHashIndex(model)
        self._rules = MergeRules(model, self._keys) if model.is_bpe else None
        self._unknown = model.ids_of_type(UNKNOWN)[0]
        self._byte_ids = np.array(
            sorted(model.ids_of_type(BYTE), key=model.surface), np.int32
        )
        self._scores = np.array([*model.scores, -np.inf])
        if self._rules:
            self._scores[:-1][~self._rules.reachable] = -np.inf
        self._scores[self._unknown] = min(model.scores) - _UNKNOWN_PENALTY

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Run Viterbi on a matrix with one word per column. Return the piece id ending at each position, or -1."""
        length = len(code_points)
        word_idx = np.arange(code_points.shape[1])
        best_scores = np.zeros((length + 1, len(word_idx)))
        last_piece, backpointer = np.full((2, length + 1, len(word_idx)), self._unknown)
        hashes = np.zeros((self._keys.longest + 1, len(word_idx)), np.uint64)
        for end in range(1, length + 1):
            width = min(end, self._keys.longest)
            suffix_hashes = hashes[-width - 1 : -1] = (
                hashes[-width:] + (code_points[end - 1] + 1)
            ) * _HASH_MULTIPLIER
            pieces = self._keys.find(suffix_hashes)
            previous = last_piece[end - width : end]
            is_unknown = pieces[-1] < 0
            if self._rules:
                edges = np.nonzero((pieces >= 0) & (previous != self._unknown))
                pieces[edges] = np.where(
                    self._rules.stay_apart(previous[edges], pieces[edges]),
                    pieces[edges],
                    -1,
                )
            pieces[-1, is_unknown] = self._unknown
            path_scores = best_scores[end - width : end] + self._scores[pieces]
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )
            backpointer[end] = end - width + best_idx

        end_pieces = np.full(code_points.shape, -1, np.int32)
        ends = np.full(len(word_idx), length)
        while len(word_idx):
            end_pieces[ends - 1, word_idx] = last_piece[ends, word_idx]
            ends = backpointer[ends, word_idx]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return end_pieces

    def _cut_long_words(self, words: Ragged) -> Ragged:
        """Split long words at character bigrams that occur in no piece. This preserves every possible path."""
        long_idx = np.flatnonzero(words.lengths > _LONG_WORD_THRESHOLD)
        positions = ranges(words.offsets[long_idx], words.lengths[long_idx])
        can_split = (
            find_sorted(self._keys.bigrams, _bigrams(words.values[positions])) < 0
        )
        return (
            Ragged(words.values, np.union1d(words.offsets, positions[1:][can_split]))
            if len(long_idx)
            else words
        )

    def _spell_out_unknown(self, ids: Ragged, code_points: np.ndarray) -> Ragged:
        """Apply byte fallback to unknown characters, or collapse each run to one id if there are no byte pieces."""
        is_unknown = ids.values == self._unknown
        if not len(self._byte_ids):
            return ids.keep(
                ~(is_unknown & np.roll(is_unknown, 1) & (ids.positions() > 0))
            )
        counts = np.ones(len(is_unknown), np.int64)
        counts[is_unknown] = (
            np.searchsorted([0x80, 0x800, 0x10000], code_points, "right") + 1
        )
        expanded_ids = np.repeat(ids.values, counts)
        utf8 = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        expanded_ids[expanded_ids == self._unknown] = self._byte_ids[utf8]
        return Ragged.from_lengths(expanded_ids, counts).joined(ids.offsets)

    def __call__(self, encoded: Ragged) -> Ragged:
        code_points = Ragged.from_strings(
            [encoded.values.tobytes().decode().replace(" ", SPACE_SYMBOL)]
        ).values
        words = Ragged(code_points, encoded.keep(encoded.values & 0xC0 != 0x80).offsets)
        chunks = self._cut_long_words(words)
        end_pieces = np.empty(len(words.values), np.int32)
        lengths = chunks.lengths
        for length in np.unique(lengths[lengths > 0]):
            positions = (
                chunks.offsets[:-1][lengths == length] + np.arange(length)[:, None]
            )
            end_pieces[positions] = self._best_paths(words.values[positions])
        ids = Ragged(end_pieces, words.offsets).keep(end_pieces >= 0)
        return self._spell_out_unknown(ids, words.values[end_pieces == self._unknown])
