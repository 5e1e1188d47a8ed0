"""Iterative algorithms on a directed graph, given as an edge list of ``src``, ``dst`` and a positive ``weight``.

Each iteration is a join and an aggregation. State is checkpointed to shared storage every few iterations,
which truncates lineage and limits recomputation after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from millrace.functions.conditions import all_not_null
from millrace.operators.joins import BROADCAST_LIMIT_BYTES, prepare_reusable_join
from millrace.scratch import RollingCheckpoint, materialize

_ITERATIONS_PER_STAGE = 5


def _add_self_loops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop for every node at which a path can end."""
    endpoints = edges.select("dst").union(sources).distinct()
    self_loops = endpoints.selectExpr(
        "dst AS src", "dst", "0 AS weight", "false AS moves"
    )
    return edges.selectExpr("src", "dst", "weight", "true AS moves").unionByName(
        self_loops
    )


def _relax_edges(
    paths: DataFrame, join_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Extend the paths that just improved by one edge, and keep the shortest per source and node.

    Existing paths are carried forward through self-loops so that ``paths`` is referenced only once.
    A union with it would double the query plan on every relaxation.
    """
    moves_expr = "explode(if(improved, array(false, true), array(false))) AS moves"
    return (
        join_edges(paths.selectExpr("source", "node AS src", "length", moves_expr))
        .selectExpr(
            "source",
            "dst AS node",
            "length + weight AS length",
            "if(moves, NULL, length) AS known",
        )
        .groupBy("source", "node")
        .agg(
            expr("min(length) AS length"),
            expr("min(length) IS DISTINCT FROM min(known) AS improved"),
        )
    )


def shortest_paths(
    edges: DataFrame, sources: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return the shortest weighted distance from each source to every reachable node: source, node, length.

    ``sources`` has a single column of nodes, each at distance 0 from itself. Runs Bellman-Ford until
    convergence, extending only the paths that improved in the previous iteration.
    """
    graph = materialize(
        _add_self_loops(materialize(edges, "edges"), sources), "steps"
    ).filter(all_not_null("src", "dst"))
    join_edges = prepare_reusable_join(graph, ["src", "moves"], broadcast_limit)
    paths = sources.toDF("source").selectExpr(
        "source", "source AS node", "0L AS length", "true AS improved"
    )
    checkpoint = RollingCheckpoint("paths")
    while True:
        for _ in range(_ITERATIONS_PER_STAGE):
            paths = _relax_edges(paths, join_edges)
        paths = checkpoint.advance(paths)
        if paths.filter("improved").isEmpty():
            return paths.drop("improved")


def _transitions(edges: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Compute the transition probability of each edge, including edges to and from a virtual node.

    The virtual node has a null id and holds the total score of all dangling nodes: it receives a copy
    of their incoming contributions and redistributes it uniformly. This avoids a separate sum over the
    dangling nodes in each iteration, so several iterations fit into one query plan.
    """
    edge_probs = edges.join(nodes.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (col("weight") / col("out_weight")).alias("share")
    )
    from_virtual = nodes.select(
        col("node").alias("dst"), lit(1 / n_nodes).alias("share")
    )
    transitions = edge_probs.unionByName(from_virtual, allowMissingColumns=True)
    dangling_nodes = nodes.filter(col("out_weight").isNull()).select(
        col("node").alias("dst")
    )
    to_virtual = (
        transitions.join(dangling_nodes, "dst", "left_semi")
        .groupBy("src")
        .agg(F.sum("share").alias("share"))
    )
    return transitions.unionByName(to_virtual, allowMissingColumns=True)


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run weighted PageRank from uniform scores for a fixed number of iterations, returning node and score.

    Each node distributes its score over its outgoing edges in proportion to their weights. Dangling nodes
    distribute theirs over all nodes. The scores sum to 1.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.select(col("src").alias("node"), "weight").unionByName(
        edges.select(col("dst").alias("node")), allowMissingColumns=True
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight")), "nodes"
    )
    n_nodes, n_non_dangling = nodes.agg(count("*"), count("out_weight")).first()
    if n_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    # Wrap ids in a struct to make the join null-safe for the virtual node.
    transitions = _transitions(edges, nodes, n_nodes).select(
        *(
            struct(col(endpoint).alias("node")).alias(endpoint)
            for endpoint in ("src", "dst")
        ),
        "share",
    )
    transitions = materialize(transitions, "transitions").filter(
        all_not_null("src", "dst")
    )
    join_transitions = prepare_reusable_join(transitions, ["src"], broadcast_limit)
    uniform_score = (
        when(col("src.node").isNull(), n_nodes - n_non_dangling).otherwise(1) / n_nodes
    )
    dst_node = col("dst").alias("src")
    incoming_score = F.sum(col("score") * col("share")).alias("received")
    new_score = ((1 - damping) * uniform_score + damping * col("received")).alias(
        "score"
    )

    scores = transitions.select("src").distinct().withColumn("score", uniform_score)
    checkpoint = RollingCheckpoint("scores")
    for iteration in range(1, iterations + 1):
        scores = (
            join_transitions(scores)
            .groupBy(dst_node)
            .agg(incoming_score)
            .select("src", new_score)
        )
        if iteration % _ITERATIONS_PER_STAGE == 0:
            scores = checkpoint.advance(scores)
    return scores.select("src.node", "score").dropna(subset="node")
