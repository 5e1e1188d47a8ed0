"""Exact Jaccard join of a single tile using set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

Work is skipped in two ways. First, each posting list is split into blocks of equal-sized sets, sorted by
shingle position, so a block scan stops at the first entry that fails the position filter. Second, a set
that closely resembles the previous one skips probing: its overlap counts are updated incrementally from
the previous set's, using the few shingles that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from millrace.llm.ragged import Ragged, run_start_mask, ranges

# Update overlaps incrementally if a set differs from the previous one by at most this fraction of its size.
_MAX_DIFFERENCE_RATIO = 0.6


@dataclass(frozen=True)
class ShingleSets:
    """Sets whose shingles follow one global order. Shingles unique to a set sort first and are not stored."""

    shingles: Ragged
    sizes: np.ndarray

    def remaining(self) -> np.ndarray:
        """Return the length of the set's suffix starting at each stored shingle."""
        return self.shingles.lengths[self.shingles.owners()] - self.shingles.positions()


class SkipIndex:
    """Inverted index over sets whose shingle ids range from 0 to ``n_shingles - 1``."""

    def __init__(self, sets: ShingleSets, n_shingles: int, percent: int):
        self._sets = sets
        self._n_shingles = n_shingles
        self._percent = percent
        set_ids = sets.shingles.owners()
        remaining = sets.remaining()
        in_prefix = 100 * remaining >= percent * sets.sizes[set_ids]
        set_ids = set_ids[in_prefix]
        shingles = sets.shingles.values[in_prefix]
        sizes = sets.sizes[set_ids]
        positions = sizes - remaining[in_prefix]
        order = np.lexsort((positions, sizes, shingles))
        is_block_start = run_start_mask(shingles[order]) | run_start_mask(sizes[order])
        self._entry_sets = set_ids[order]
        self._entry_keys = (np.cumsum(is_block_start) - 1) << 32 | positions[order]
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = sizes[order][is_block_start]
        self._block_keys = shingles[order][is_block_start] << 32 | self._block_sizes

    def candidates(self, shingles: np.ndarray, size: int) -> np.ndarray:
        """Return the indexed sets that pass the prefix, size and position filters for a probe set."""
        min_size = -(-self._percent * size // 100)
        max_size = 100 * size // self._percent
        prefix = shingles[: max(len(shingles) - min_size + 1, 0)] << 32
        starts = np.searchsorted(self._block_keys, prefix | min_size)
        counts = np.searchsorted(self._block_keys, prefix | max_size, "right") - starts
        blocks = ranges(starts, counts)
        remaining = np.repeat(len(shingles) - np.arange(len(prefix)), counts)
        min_overlap = -(
            -self._percent * (size + self._block_sizes[blocks]) // (100 + self._percent)
        )
        blocks = blocks[remaining >= min_overlap]
        min_overlap = min_overlap[remaining >= min_overlap]
        stops = np.searchsorted(
            self._entry_keys,
            (blocks << 32) + self._block_sizes[blocks] - min_overlap,
            "right",
        )
        return np.unique(
            self._entry_sets[
                ranges(self._block_starts[blocks], stops - self._block_starts[blocks])
            ]
        )

    def overlaps_with(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the size of each candidate's intersection with ``shingles``."""
        candidate_shingles = self._sets.shingles.take(candidates)
        in_probe = np.zeros(self._n_shingles, bool)
        in_probe[shingles] = True
        return candidate_shingles.sums(
            in_probe[candidate_shingles.values].astype(np.int64)
        )

    @cached_property
    def _holders(self) -> Ragged:
        shingles = self._sets.shingles
        counts = np.bincount(shingles.values, minlength=self._n_shingles)
        return Ragged.from_lengths(
            shingles.owners()[np.argsort(shingles.values)], counts
        )

    def all_overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Return the size of each indexed set's intersection with ``shingles``."""
        return np.bincount(
            self._holders.take(shingles).values, minlength=len(self._sets.sizes)
        )


def find_similar_sets(
    indexed_sets: ShingleSets, probe_sets: ShingleSets, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set's index with the indices of all indexed sets that meet the ``percent`` threshold."""
    combined = indexed_sets.shingles.followed_by(probe_sets.shingles)
    vocab, shingle_ids = np.unique(combined.values, return_inverse=True)
    combined = Ragged(shingle_ids, combined.offsets)
    indexed_ids = np.arange(len(indexed_sets.sizes))
    index = SkipIndex(
        ShingleSets(combined.rows(0, len(indexed_ids)), indexed_sets.sizes),
        len(vocab),
        percent,
    )
    probes = combined.rows(len(indexed_ids), len(combined))

    # Similar sets tend to have the same minimum hash, so sorting by it places them next to each other.
    order = np.argsort(
        np.minimum.reduceat(probes.values, probes.offsets[:-1]), kind="stable"
    )
    previous, previous_overlaps = None, None
    for probe_idx in order.tolist():
        shingles = probes[probe_idx]
        size = int(probe_sets.sizes[probe_idx])
        if previous is not None:
            added = np.setdiff1d(shingles, previous, True)
            removed = np.setdiff1d(previous, shingles, True)
        if previous is None or len(added) + len(removed) > _MAX_DIFFERENCE_RATIO * size:
            candidates = index.candidates(shingles, size)
            overlaps = index.overlaps_with(shingles, candidates)
            previous_overlaps = None
        else:
            if previous_overlaps is None:
                previous_overlaps = index.all_overlaps(previous)
            candidates = indexed_ids
            overlaps = previous_overlaps = (
                previous_overlaps
                + index.all_overlaps(added)
                - index.all_overlaps(removed)
            )
        previous = shingles
        yield probe_idx, candidates[
            100 * overlaps
            >= percent * (size + indexed_sets.sizes[candidates] - overlaps)
        ]
