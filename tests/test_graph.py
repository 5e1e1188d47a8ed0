"""Tests of graph algorithms against reference implementations, using both broadcast and shuffle joins."""

from __future__ import annotations

import heapq
import random
from collections import Counter

import pytest

from millrace.operators.graph import page_rank, shortest_paths
from millrace.operators.joins import BROADCAST_LIMIT_BYTES
from millrace.sources.inline import create_dataframe
from tests.support import to_multiset, settings


@pytest.fixture
def edges() -> list[tuple[int, int, int]]:
    """Build a graph with a hub (half the edges), parallel edges, self-loops, sinks and a disconnected component."""
    randint = random.Random(5).randint
    random_edges = [(randint(1, 25), randint(0, 40), randint(1, 9)) for _ in range(60)]
    return [
        *((0, node, randint(20, 90)) for node in range(1, 60)),
        *random_edges,
        *random_edges[:3],
        (3, 3, 1),
        (70, 71, 1),
    ]


@pytest.fixture(params=[BROADCAST_LIMIT_BYTES, 0])
def broadcast_limit(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield request.param


def dijkstra(edges, source):
    distances, queue = {}, [(0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for src, dst, weight in edges:
                if src == node:
                    heapq.heappush(queue, (distance + weight, dst))
    return [(source, node, distance) for node, distance in distances.items()]


def power_iteration(edges, iterations):
    nodes = {node for src, dst, _ in edges for node in (src, dst)}
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * value
            for node, value in contributions.items()
        }
    return scores


def test_shortest_paths(spark, edges, broadcast_limit):
    sources = [0, 3, 3, 70, 99]
    paths = shortest_paths(
        create_dataframe(spark, edges, ["src", "dst", "weight"]),
        create_dataframe(spark, [(source,) for source in sources], ["node"]),
        broadcast_limit,
    )
    assert to_multiset(paths) == to_multiset(
        path for source in set(sources) for path in dijkstra(edges, source)
    )


@pytest.mark.parametrize("has_dead_ends", [True, False])
def test_page_rank(spark, edges, broadcast_limit, has_dead_ends):
    edges = edges if has_dead_ends else edges + [(dst, src, 1) for src, dst, _ in edges]
    ranks = page_rank(
        create_dataframe(spark, edges, ["src", "dst", "weight"]),
        7,
        broadcast_limit=broadcast_limit,
    )
    assert dict(ranks.collect()) == pytest.approx(power_iteration(edges, 7), rel=1e-12)
