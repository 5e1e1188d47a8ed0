"""Tests for maximum inner product search, using brute force as the reference."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.datasets import load
from millrace.llm.neighbors import SearchSettings, find_nearest_neighbors
from millrace.llm.pstable import LSHTables, build_probe_sequence
from millrace.sources.inline import create_dataframe
from tests.llm.support import with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, list(rows), "vec_id bigint, embedding array<double>")
    )


def recall(result_df, vectors: np.ndarray, query_ids, k: int) -> float:
    """Validate ranks, ordering and scores, then return recall@k against the exact neighbors."""
    rows, hits = sorted(result_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for index, query_id in enumerate(query_ids):
        neighbors, scores = rows[index * k : (index + 1) * k], (
            vectors * vectors[query_id]
        ).sum(axis=1)
        assert [row.score for row in neighbors] == pytest.approx(
            [scores[row.vec_id] for row in neighbors], abs=1e-12
        )
        assert neighbors == sorted(neighbors, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in neighbors}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(rows)


def test_recall_on_sample_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in load(spark, data_dir, "embeddings").orderBy("vec_id").collect()
        ]
    )
    assert (
        recall(
            queries.nearest_embeddings(spark, data_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.95
    )


def test_recall_beyond_tuning_sample_with_varying_norms_and_skewed_buckets(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 12)) * rng.lognormal(0, 0.3, (3_000, 1))
    vectors[::3] = vectors[0]
    vectors[1:1_500:3] = vectors[1] + rng.normal(0, 1e-3, (500, 12))
    df = table(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(cell_bytes=12 * 8 * 150)
    result_df = find_nearest_neighbors(
        df, df.filter("vec_id % 2 = 0"), 5, settings=settings
    )
    assert recall(result_df, vectors, range(0, 3_000, 2), 5) >= 0.9


def test_search_prunes_most_candidates_for_clustered_vectors(spark, caplog):
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(size=(301, 32)), (20, 1)) + rng.normal(
        0, 0.2, (6_020, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = table(spark, enumerate(vectors.tolist()))
    with caplog.at_level("INFO", "millrace.llm.neighbors"):
        result_df = find_nearest_neighbors(df, df.filter("vec_id % 10 = 0"), 10)
    assert recall(result_df, vectors, range(0, 6_020, 10), 10) >= 0.93
    assert caplog.records[-1].args[-1] < 0.1


def test_query_with_empty_buckets_returns_all_neighbors(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 16))
    df = table(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(recall=0, n_tables=1, bucket_rows=1)
    result_df = find_nearest_neighbors(
        df, df.filter("vec_id < 9"), 300, settings=settings
    )
    assert recall(result_df, vectors, range(9), 300) == 1


def test_probes_start_at_query_bucket_and_cross_nearest_boundary_first():
    probe_sequence = build_probe_sequence(3, 100)
    assert len({tuple(row) for row in probe_sequence}) == len(probe_sequence) == 3**3
    tables = LSHTables(
        np.zeros((2, 1, 3)), np.array([[0.5, 0.95, 0.2]]), np.array([[100, 10, 1]]), 1.0
    )
    assert tables.probes(np.ones((1, 1)), probe_sequence)[0, 0, :4].tolist() == [
        0,
        10,
        -1,
        9,
    ]


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (4, [9.0, 9.0]),
    ]
    df = table(
        spark, [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = sorted(find_nearest_neighbors(df, df, 20).collect())
    assert len(actual) == 12 and actual[:3] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert find_nearest_neighbors(
        df, df.filter("vec_id = 3"), 1, other_ids_only=False
    ).collect() == [(3, 1, 3, 5.0)]


def test_handles_empty_tables(spark):
    df = table(spark, ((i, [1.0, float(i)]) for i in range(100)))
    assert find_nearest_neighbors(df.limit(0), df, 3).isEmpty()
    assert find_nearest_neighbors(df, df.limit(0), 3).isEmpty()
