"""Approximate maximum inner product search with multi-probe p-stable locality-sensitive hashing (LSH).

Every vector hashes to one bucket per table, and buckets are partitioned into cells of bounded size. A query
is routed only to the cells whose buckets it probes. Each cell scores its candidates exactly and returns the
top k; the results are then merged across tables. Bucket granularity and probe count are tuned against the
exact neighbors of a bounded sample of the queries, computed over all vectors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    flatten,
    forall,
    get,
    hypot,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from millrace.llm.batches import make_struct_list_array
from millrace.llm.pstable import (
    BITS_PER_PROJECTION,
    LSHTables,
    build_probe_sequence,
    compute_recall_and_selectivity,
)
from millrace.llm.ragged import Ragged, run_start_mask, mix, ranges
from millrace.llm.tiles import cogroup_in_tiles
from millrace.scratch import materialize, materialize_with_cleanup

log = logging.getLogger(__name__)

_CANDIDATES_SCHEMA = "query_id long, found array<struct<loss: double, vec_id: long>>"
_KEYS_PER_CHUNK = 1 << 20
_SLICES_PER_MERGE_GROUP = 256
# Sending a probe to its cell costs about as much as scoring this many candidates.
_PROBE_COST = 10


@dataclass(frozen=True)
class SearchSettings:
    """Target recall and size limits for a search.

    ``recall`` is the mean over at most ``tuning_queries`` sampled queries. Tuning tries no buckets smaller than
    about ``bucket_rows``, and at most ``most_probes`` probes per table. More tables mean fewer candidates but a
    larger shuffle.
    """

    recall: float = 0.96
    tuning_queries: int = 256
    n_tables: int = 8
    bucket_rows: int = 16
    most_probes: int = 512
    cell_bytes: int = 8 << 20
    seed: int = 0


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        Ragged.from_lists(vectors).values.astype(np.float64).reshape(len(vectors), -1)
    )


def _assign_cells(keys: np.ndarray, cells_per_table: int) -> np.ndarray:
    """Return the cell id of each bucket key. ``keys`` is indexed by row, table and probe."""
    table_ids = np.arange(keys.shape[1])[:, None]
    return table_ids * cells_per_table + (mix(keys) % np.uint64(cells_per_table)).view(
        np.int64
    )


def _route_to_cells(
    keys_of, keys_per_row: int, cells_per_table: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Add a ``stops`` column listing each row's target cells and its bucket keys in each cell."""
    chunk_size = max(_KEYS_PER_CHUNK // keys_per_row, 1)
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        keys = np.atleast_3d(keys_of(_to_matrix(chunk["vector"])))
        cells = _assign_cells(keys, cells_per_table).reshape(len(chunk), -1)
        order = np.argsort(cells, axis=1, kind="stable")
        cells, keys = (
            np.take_along_axis(x.reshape(len(chunk), -1), order, axis=1).ravel()
            for x in (cells, keys)
        )
        starts = np.flatnonzero(
            run_start_mask(cells) | (np.arange(len(cells)) % keys_per_row == 0)
        )
        routes = make_struct_list_array(
            np.searchsorted(starts, keys_per_row * np.arange(len(chunk) + 1)),
            cell=cells[starts],
            buckets=Ragged(keys, np.append(starts, len(keys))).to_binary(),
        )
        yield chunk.append_column("stops", routes)


def _search_cell(
    k: int, other_ids_only: bool, members: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` among the members of its probed buckets. ``loss`` is the negated inner product."""
    queries, losses, neighbor_ids = (
        queries[: len(queries) if len(members) else 0],
        [np.empty(0)],
        [np.empty(0, np.int64)],
    )
    if len(queries):
        buckets, probes = (
            Ragged.from_binary(x["buckets"].combine_chunks(), np.int64)
            for x in (members, queries)
        )
        order = np.argsort(buckets.values)
        buckets, members = buckets.values[order], members.take(order)
        ids = members["id"].to_numpy()
        vectors = _to_matrix(members["vector"])
        tolerance = 1e-12 * np.abs(vectors).max()
        for row, (query_id, query) in enumerate(
            zip(queries["id"].to_numpy(), _to_matrix(queries["vector"]))
        ):
            starts = np.searchsorted(buckets, probe_keys := np.unique(probes[row]))
            candidates = ranges(
                starts, np.searchsorted(buckets, probe_keys, "right") - starts
            )
            if other_ids_only:
                candidates = candidates[ids[candidates] != query_id]
            if len(candidates) > k:
                approx_scores = vectors[candidates] @ query
                candidates = candidates[
                    ~(
                        approx_scores
                        < np.partition(approx_scores, -k)[-k]
                        - tolerance * np.abs(query).sum()
                    )
                ]
            # Sum in a fixed order so that a pair scores the same in every table and identical vectors tie exactly.
            loss = -np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[candidates], loss))[:k]
            losses.append(loss[top_k])
            neighbor_ids.append(ids[candidates[top_k]])
    neighbors = make_struct_list_array(
        np.cumsum(list(map(len, neighbor_ids))),
        loss=np.hstack(losses),
        vec_id=np.hstack(neighbor_ids),
    )
    return pa.table({"query_id": queries["id"], "found": neighbors})


def _search_tile(
    k: int, other_ids_only: bool, members: pa.Table, queries: pa.Table
) -> pa.Table:
    """Run ``_search_cell`` and add ``lane``, a grouping key for merging the results of many slices in two stages."""
    results = _search_cell(k, other_ids_only, members, queries)
    return results.append_column(
        "lane",
        [queries["left_slice"].to_numpy()[: len(results)] // _SLICES_PER_MERGE_GROUP],
    )


def _search_brute_force(
    k: int, other_ids_only: bool, queries: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    def assign_single_bucket(table: pa.Table) -> pa.Table:
        return table.append_column("buckets", pa.repeat(bytes(8), len(table)))

    for members in map(pa.table, batches):
        yield from _search_cell(
            k,
            other_ids_only,
            assign_single_bucket(members),
            assign_single_bucket(queries),
        ).to_batches()


@dataclass(frozen=True)
class _NeighborSearch:
    """Materialized vectors (``id``, ``vector``), their statistics and the search parameters."""

    vectors: DataFrame
    n_rows: int
    dimension: int
    largest_norm: float
    k: int
    other_ids_only: bool
    settings: SearchSettings

    def tables(self, n_projections: int) -> LSHTables:
        n_tables = self.settings.n_tables if n_projections else 1
        return LSHTables.draw(
            self.dimension,
            n_tables,
            n_projections,
            self.largest_norm,
            self.settings.seed,
        )

    def run(
        self, queries: DataFrame, n_projections: int = 0, n_probes: int = 1
    ) -> DataFrame:
        """Return the sorted neighbors (``found``) per ``query_id``. With no projections, the search is exact."""
        tables = self.tables(n_projections)
        probe_sequence = build_probe_sequence(n_projections, n_probes)
        cell_rows = max(self.settings.cell_bytes // (8 * self.dimension), 1)

        def route_rows(df: DataFrame, keys_of, keys_per_table: int) -> DataFrame:
            route = partial(
                _route_to_cells,
                keys_of,
                len(tables.shifts) * keys_per_table,
                math.ceil(self.n_rows / cell_rows),
            )
            schema = (
                f"{df.schema.toDDL()}, stops array<struct<cell: long, buckets: binary>>"
            )
            df = materialize(df.mapInArrow(route, schema), "routed")
            return df.select("id", "vector", lit(1).alias("weight"), inline("stops"))

        routed_vectors = route_rows(self.vectors, tables.buckets, 1)
        routed_queries = route_rows(
            queries, partial(tables.probes, order=probe_sequence), len(probe_sequence)
        )
        search = partial(_search_tile, self.k, self.other_ids_only)
        results = cogroup_in_tiles(
            routed_vectors, routed_queries, "cell", 2 * cell_rows
        )
        results = results.applyInArrow(
            lambda left, right: search(left, right), f"{_CANDIDATES_SCHEMA}, lane long"
        )
        return materialize(
            self.merge(self.merge(results, "query_id", "lane"), "query_id"), "found"
        )

    def merge(self, results: DataFrame, *keys: str) -> DataFrame:
        """Merge candidate lists into a deduplicated top ``k`` per key. Sorting makes cross-table duplicates adjacent."""
        merged = results.groupBy(*keys).agg(
            sort_array(flatten(collect_list("found"))).alias("found")
        )
        deduplicated = F.filter(
            "found",
            lambda entry, i: ~get("found", i - 1)["vec_id"].eqNullSafe(entry["vec_id"]),
        )
        return merged.withColumn("found", F.slice(deduplicated, 1, self.k))

    def true_neighbors(self, sample: pa.Table) -> pa.Table:
        """Return the exact top ``k`` vectors per ``query_id`` for a small query sample, using a full scan."""
        results = self.vectors.mapInArrow(
            partial(_search_brute_force, self.k, self.other_ids_only, sample),
            _CANDIDATES_SCHEMA,
        )
        rank = row_number().over(Window.partitionBy("query_id").orderBy("loss", "id"))
        ranked = results.select(
            "query_id", inline("found").alias("loss", "id")
        ).withColumn("rank", rank)
        return self.vectors.join(
            broadcast(ranked.filter(col("rank") <= self.k)), "id"
        ).toArrow()

    def tune(self, queries: DataFrame) -> tuple[int, int]:
        """Return the lowest-cost projection and probe counts that reach the target recall on sampled queries."""
        max_projections = int(
            math.log2(max(self.n_rows / self.settings.bucket_rows, 1))
            / BITS_PER_PROJECTION
        )
        sample = (
            queries.orderBy(xxhash64("id"))
            .limit(self.settings.tuning_queries)
            .toArrow()
        )
        if not max_projections or not len(ground_truth := self.true_neighbors(sample)):
            return 0, 1
        query_vectors = _to_matrix(sample["vector"])
        neighbors = _to_matrix(ground_truth["vector"])
        query_indices = pc.index_in(ground_truth["query_id"], sample["id"]).to_numpy()
        configs = []
        for n_projections in range(max_projections, 0, -2):
            tables = self.tables(n_projections)
            probe_sequence = build_probe_sequence(
                n_projections, self.settings.most_probes
            )
            recalls, selectivities = compute_recall_and_selectivity(
                tables.probes(query_vectors, probe_sequence),
                tables.buckets(neighbors),
                query_indices,
            )
            for last_probe in np.flatnonzero(recalls >= self.settings.recall)[
                :1
            ].tolist():
                cost = (
                    selectivities[last_probe] * self.n_rows
                    + _PROBE_COST * (last_probe + 1) * self.settings.n_tables
                )
                configs.append(
                    (
                        cost,
                        n_projections,
                        last_probe + 1,
                        recalls[last_probe],
                        selectivities[last_probe],
                    )
                )
        _, *best = min(configs, default=(self.n_rows, 0, 1, 1.0, 1.0))
        log.info(
            "%d projections and %d probes a table have recall %.3f and score %.3f of the vectors",
            *best,
        )
        return best[0], best[1]


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one finite, non-zero ``vector`` per ``id``."""
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    other_ids_only: bool = True,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

    Both DataFrames have ``vec_id`` and ``embedding``. Ties go to the smaller id, and ``other_ids_only``
    excludes a query's own id. A query whose buckets hold too few vectors falls back to exact search, so it
    gets fewer than ``k`` neighbors only if no more exist.

    Rows are ignored if their id or vector is null, or the vector is zero, contains a null or non-finite value,
    or does not have the most common dimension of the indexed vectors. For duplicate ids, the
    lexicographically smallest vector is used.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def build() -> DataFrame:
        # Identical vectors tie, so only the first k + 1 copies by id can appear in any result.
        copy_number = row_number().over(Window.partitionBy("vector").orderBy("id"))
        indexed = (
            _get_valid_vectors(vectors)
            .withColumn("copy", copy_number)
            .filter(col("copy") <= k + 1)
            .drop("copy")
        )
        indexed = materialize(indexed, "vectors")
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        dimension_stats = indexed.groupBy(size("vector").alias("dimension")).agg(
            count("*").alias("n"), F.max(norm)
        )
        dimension, n_rows, largest_norm = dimension_stats.orderBy(
            desc("n"), "dimension"
        ).first() or (1, 0, 1.0)
        matches_dimension = size("vector") == dimension
        search = _NeighborSearch(
            indexed.filter(matches_dimension),
            n_rows,
            dimension,
            largest_norm,
            k,
            other_ids_only,
            settings,
        )

        valid_queries = materialize(
            _get_valid_vectors(queries).filter(matches_dimension), "queries"
        )
        results = search.run(valid_queries, *search.tune(valid_queries)).filter(
            size("found") == k
        )
        fallback_queries = materialize(
            valid_queries.join(results, col("id") == col("query_id"), "left_anti"),
            "short",
        )
        if not fallback_queries.isEmpty():
            results = results.union(search.run(fallback_queries))
        ranked = results.select(
            "query_id", posexplode("found").alias("place", "neighbor")
        )
        rank = col("place") + 1
        score = -col("neighbor.loss")
        return ranked.select(
            "query_id", rank.alias("rank"), "neighbor.vec_id", score.alias("score")
        )

    return materialize_with_cleanup(vectors.sparkSession, "neighbors", build)
