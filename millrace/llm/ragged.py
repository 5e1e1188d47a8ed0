"""Ragged arrays: variable-length rows stored in flat NumPy arrays for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever a value differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(queries.shape, -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Ragged:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_strings(cls, texts: Sequence[str]) -> Ragged:
        """Convert each string to a row of Unicode code points."""
        return cls.from_lengths(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"),
            [len(t) for t in texts],
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Ragged:
        """Convert an Arrow list array to rows. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def from_binary(
        cls, array: pa.Array, dtype: np.dtype | type | str = np.uint8
    ) -> Ragged:
        """Reinterpret each Arrow string or binary value as a row of ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(
            array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return ranges(np.zeros(len(self), np.int64), self.lengths)

    def rows(self, start: int, stop: int) -> Ragged:
        """Slice rows ``start:stop`` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> Ragged:
        """Select the rows at ``indices``, in the order given."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged.from_lengths(self.values[ranges(starts, lengths)], lengths)

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> Ragged:
        """Merge rows ``group_offsets[i]:group_offsets[i + 1]`` into output row ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def followed_by(self, other: Ragged) -> Ragged:
        """Concatenate these rows with the rows of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. Its last axis must align with ``values``."""
        nonempty_rows = np.flatnonzero(self.lengths)
        totals = np.zeros((*terms.shape[:-1], len(self)), terms.dtype)
        totals[..., nonempty_rows] = np.add.reduceat(
            terms, self.offsets[nonempty_rows], axis=-1
        )
        return totals

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row. Values must fit in 32 bits."""
        return self.sums(mix((self.positions() << 32) + self.values))

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Return the unique rows in order of first occurrence, and each input row's index into them."""
        encoded = self.to_binary(pa.large_binary()).dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def to_binary(self, arrow_type: pa.DataType = pa.binary()) -> pa.Array:
        """Pack the bytes of each row into one Arrow value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            arrow_type
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_strings(self) -> list[str]:
        """Decode each row of bytes as UTF-8, replacing invalid sequences with U+FFFD."""
        content = self.values.tobytes()
        return [
            content[start:stop].decode(errors="replace")
            for start, stop in pairwise(self.offsets.tolist())
        ]


class RowFunctionCache:
    """Memoize a row-wise function of ``Ragged``, evaluating it only on unique, uncached rows.

    The first rows seen, up to ``capacity`` values in total, are cached across calls. When the rows are
    the words of a corpus, the cache soon holds all the frequent ones.
    """

    def __init__(self, function: Callable[[Ragged], Ragged], capacity: int = 1 << 22):
        self._function = function
        self._capacity = capacity
        self._rows: Ragged | None = None
        self._results: Ragged | None = None
        # Sorted hashes of the cached rows, and the row index for each hash.
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)

    def _recall(self, rows: Ragged, hashes: np.ndarray) -> np.ndarray:
        """Return each row's cache index, or -1 on a miss. Values are compared to rule out hash collisions."""
        hash_order = np.argsort(hashes)
        cache_indices = np.full(len(rows), -1)
        positions = find_sorted(self._hashes, hashes[hash_order])
        cache_indices[hash_order[positions >= 0]] = self._numbers[
            positions[positions >= 0]
        ]
        candidates = self._rows.to_binary(pa.large_binary()).take(
            pa.array(cache_indices, mask=cache_indices < 0)
        )
        return np.where(
            pc.equal(candidates, rows.to_binary(pa.large_binary())).fill_null(False),
            cache_indices,
            -1,
        )

    def __call__(self, rows: Ragged) -> Ragged:
        unique_rows, inverse = rows.distinct()
        hashes = unique_rows.hashes()
        n_cached = len(self._hashes)
        cache_indices = (
            self._recall(unique_rows, hashes)
            if n_cached
            else np.full(len(unique_rows), -1)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses], all_rows = n_cached + np.arange(
            len(misses)
        ), unique_rows.take(misses)
        results = self._function(all_rows)
        if n_cached:
            all_rows = self._rows.followed_by(all_rows)
            results = self._results.followed_by(results)

        n_retained = np.searchsorted(all_rows.offsets, self._capacity, "right") - 1
        self._rows, self._results = all_rows.rows(0, n_retained), results.rows(
            0, n_retained
        )
        new_entries = misses[np.argsort(hashes[misses[: n_retained - n_cached]])]
        insert_positions = np.searchsorted(self._hashes, hashes[new_entries])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[new_entries])
        self._numbers = np.insert(
            self._numbers, insert_positions, cache_indices[new_entries]
        )
        return results.take(cache_indices).take(inverse)
