"""Locality-sensitive hashing (LSH) with 2-stable projections and multi-probe sequences.

The hashes follow Datar et al. (2004) and the probe sequence follows Lv et al. (2007). Inner product search is
reduced to Euclidean search by scaling all vectors into the unit ball and adding a coordinate that puts them on
the unit sphere: the nearest augmented vector then has the largest inner product with the query.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

QUANTIZATION_WIDTH = 3.0
# At that width, two orthogonal unit vectors have a collision probability of 0.63 per projection.
BITS_PER_PROJECTION = 0.67


def build_probe_sequence(n_projections: int, n_probes: int) -> np.ndarray:
    """Return the perturbations most likely to succeed, best first, as rows of a 0/1 matrix.

    The first row is the zero perturbation. Column ``j`` represents crossing the query's ``j``-th nearest
    slot boundary; columns ``j`` and ``-1 - j`` are the two sides of one projection. A perturbation's success
    probability decreases with the expected sum of squared distances to the boundaries it crosses.
    """
    ranks = np.arange(1, n_projections + 1)
    near_costs = ranks * (ranks + 1) / (4 * (n_projections + 1) * (n_projections + 2))
    costs = np.append(
        near_costs, (1 - ranks / (n_projections + 1) + near_costs)[::-1]
    ).tolist()
    perturbations = [()]
    heap = [(costs[0], (0,))] if costs else []
    while heap and len(perturbations) < n_probes:
        cost, boundaries = heapq.heappop(heap)
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            heapq.heappush(
                heap,
                (
                    cost + costs[next_boundary] - costs[boundaries[-1]],
                    (*boundaries[:-1], next_boundary),
                ),
            )
            heapq.heappush(
                heap, (cost + costs[next_boundary], (*boundaries, next_boundary))
            )
    probe_sequence = np.zeros((len(perturbations), len(costs)), np.int64)
    for row, boundaries in enumerate(perturbations):
        probe_sequence[row, list(boundaries)] = 1
    return probe_sequence


def compute_recall_and_selectivity(
    probes: np.ndarray, buckets: np.ndarray, query_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the recall and the estimated selectivity (fraction of all vectors scored) for each probe count.

    ``buckets`` holds the bucket keys of the true neighbors, and ``query_indices`` maps each neighbor to its
    query in ``probes``. Selectivity uses the other queries' neighbors as a proxy for all vectors.
    """
    true_positives, own_hits, all_hits = np.zeros((3, probes.shape[2]))
    for query_index, probe_keys in enumerate(probes):
        hits = (buckets[query_indices == query_index][:, :, None] == probe_keys).sum(
            axis=1
        )
        true_positives += (hits.cumsum(axis=1) > 0).sum(axis=0)
        own_hits += hits.sum(axis=0)
    for keys, probe_keys in zip(np.sort(buckets.T), probes.swapaxes(0, 1)):
        all_hits += (
            np.searchsorted(keys, probe_keys, "right")
            - np.searchsorted(keys, probe_keys)
        ).sum(axis=0)
    return true_positives / len(buckets), np.cumsum(all_hits - own_hits) / (
        len(buckets) * max(len(probes) - 1, 1)
    )


@dataclass(frozen=True)
class LSHTables:
    """Random projections for each hash table. A bucket's key is a random linear combination of its slot indices.

    Tables without projections have a single bucket, which makes a search exact.
    """

    directions: np.ndarray
    shifts: np.ndarray
    key_factors: np.ndarray
    largest_norm: float

    @classmethod
    def draw(
        cls,
        dimension: int,
        n_tables: int,
        n_projections: int,
        largest_norm: float,
        seed: int,
    ) -> LSHTables:
        """Generate random tables for vectors of the given dimension with norms up to ``largest_norm``."""
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_projections)
        directions = rng.standard_normal((dimension + 1, *shape)) / QUANTIZATION_WIDTH
        return cls(
            directions,
            rng.random(shape),
            rng.integers(1 << 62, size=shape),
            largest_norm,
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.key_factors).sum(axis=2)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        scaled = vectors / self.largest_norm
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        return self._keys(
            np.floor(np.tensordot(augmented, self.directions, 1) + self.shifts)
        )

    def probes(self, queries: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per query and table, in the ``order`` from ``build_probe_sequence``."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        slots, slot_offsets = np.divmod(
            np.tensordot(unit_vectors, self.directions[:-1], 1) + self.shifts, 1
        )
        boundary_order = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=2), axis=2
        )
        key_deltas = np.take_along_axis(
            np.hstack([-self.key_factors, self.key_factors])[None],
            boundary_order,
            axis=2,
        )
        return self._keys(slots)[:, :, None] + key_deltas @ order.T
