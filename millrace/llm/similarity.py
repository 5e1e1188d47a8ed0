"""Exact Jaccard self-join of a corpus on word shingles, and grouping of the resulting near-duplicates.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. Shingles are counted across all sets and ordered by ascending frequency (``shingles``). Sets with too few
   shared shingles are pruned, and sets that differ only in their unique shingles are also collapsed.
3. Similar sets share a shingle in their short prefixes. Each set is assigned to a ``home`` bucket, the minimum
   set id it shares a prefix shingle with, and is replicated to its candidates' home buckets that have lower ids.
   Each pair is therefore compared in exactly one bucket, and a set is shuffled once per bucket, not per shingle.
4. Buckets are split into tiles of bounded size and joined by ``skip_join``. Each tile returns link counts and a
   spanning forest instead of the matching pairs, and ``components`` merges the forests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from millrace.llm.components import find_connected_components
from millrace.llm.ragged import Ragged
from millrace.llm.shingles import (
    find_hot_shingles,
    with_shared_shingles,
    summarize_shingles,
)
from millrace.llm.skip_join import ShingleSets, find_similar_sets
from millrace.llm.tiles import cogroup_in_tiles
from millrace.operators.joins import join_on, join_aggregate
from millrace.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 5
PERCENT = 75
TILE_SHINGLES = 1 << 19


def _join_tile(build_side: pa.Table, probe_side: pa.Table, percent: int) -> pa.Table:
    """Return each linked set's count of matching documents from other sets, and its root within this tile."""
    ids, nodes = np.unique(
        np.append(build_side["id"].to_numpy(), probe_side["id"].to_numpy()),
        return_inverse=True,
    )
    build_nodes, probe_nodes = np.split(nodes, [len(build_side)])
    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    if len(build_side) and len(probe_side):
        indexed_sets, probe_sets = (
            ShingleSets(
                Ragged.from_lists(side["shingles"].combine_chunks()),
                side["size"].to_numpy(),
            )
            for side in (build_side, probe_side)
        )
        build_copies = build_side["copies"].to_numpy()
        probe_copies = probe_side["copies"].to_numpy()
        is_replica = probe_side["visiting"].to_numpy()
        for probe_idx, matches in find_similar_sets(indexed_sets, probe_sets, percent):
            node = probe_nodes[probe_idx]
            matches = matches[build_nodes[matches] != node]
            links[node] += build_copies[matches].sum()
            if is_replica[probe_idx]:
                links[build_nodes[matches]] += probe_copies[probe_idx]
            linked_roots = np.append(roots[build_nodes[matches]], roots[node])
            if linked_roots.min() < linked_roots.max():
                roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return pa.table({"id": ids, "reaches": ids[roots], "links": links}).filter(
        (links > 0) | (ids[roots] < ids)
    )


def _placements(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to its ``home`` bucket and, flagged as ``visiting``, to its candidates' lower-id buckets."""
    prefix_length = size("shingles") - expr(f"({percent} * size + 99) div 100") + 1
    prefix = F.slice("shingles", 1, greatest(prefix_length, lit(0)).cast("int"))
    postings = sets.select("id", explode(prefix).alias("shingle"))
    stats = postings.groupBy("shingle").agg(
        F.min("id").alias("least"), count("*").alias("length")
    )
    postings = materialize(
        join_aggregate(
            postings, stats.filter("length > 1").drop("length"), ["shingle"]
        ),
        "postings",
    )
    buckets = materialize(
        postings.groupBy("id").agg(F.min("least").alias("home")), "homes"
    )
    bucketed = postings.drop("least").join(buckets, "id")
    candidates = bucketed.select("shingle", col("home").alias("other")).distinct()
    replicas = (
        bucketed.join(candidates, "shingle")
        .filter("other < home")
        .select("id", col("other").alias("home"))
        .distinct()
    )
    return buckets.withColumn("visiting", lit(False)).union(
        replicas.withColumn("visiting", lit(True))
    )


def _group_equivalent_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Group sets with the same size and shared shingles, using the minimum id as the representative (``head``).

    Pages generated from one template are a typical example. Members of a group have the same matches outside
    it, and either every pair of members is similar or none is.
    """
    n_shared = size("shingles").cast("long")
    is_similar = 100 * n_shared >= percent * (2 * col("size") - n_shared)
    signature = struct(
        "size",
        xxhash64("shingles").alias("first"),
        xxhash64("size", "shingles").alias("second"),
    )
    signatures = sets.select(
        "id", "copies", is_similar.alias("is_close"), signature.alias("shape")
    )
    groups = signatures.groupBy("shape").agg(
        F.min("id").alias("head"), F.sum("copies").alias("family_copies")
    )
    inner_links = (
        when(col("is_close"), col("family_copies") - col("copies"))
        .otherwise(0)
        .alias("inner_links")
    )
    return join_aggregate(signatures, groups, ["shape"]).select(
        "id", "head", "family_copies", inner_links
    )


def _link_sets(sets: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """Return each linked set's count of matching documents from other sets (``links``) and component id (``least``)."""
    groups = materialize(_group_equivalent_sets(sets, percent), "families")
    representatives = join_on(
        sets.drop("copies"),
        groups.filter("id > head").select("id"),
        ["id"],
        "left_anti",
        "small",
    )
    bucketed = (
        _placements(representatives, percent)
        .join(representatives, "id")
        .withColumn("weight", size("shingles"))
    )
    bucketed = materialize(
        bucketed.join(groups.select("id", col("family_copies").alias("copies")), "id"),
        "placed",
    )
    tiles = cogroup_in_tiles(
        bucketed.filter("NOT visiting"), bucketed, "home", tile_shingles
    ).applyInArrow(
        lambda build_side, probe_side: _join_tile(build_side, probe_side, percent),
        "id long, reaches long, links long",
    )
    tiles = materialize(tiles, "tiles")
    outer_links = tiles.groupBy(col("id").alias("head")).agg(
        F.sum("links").alias("outer_links")
    )
    components = outer_links.join(
        find_connected_components(tiles.select("id", "reaches")).toDF("head", "least"),
        "head",
        "left",
    )
    links = (col("inner_links") + coalesce("outer_links", lit(0))).alias("links")
    linked = join_aggregate(groups, components, ["head"], "left")
    return linked.select("id", links, coalesce("least", "head").alias("least")).filter(
        "links > 0"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent / 100``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``n_links`` (the number of other documents it matches)
    and ``component_id`` (the minimum id in its connected component). No link is missed, barring 64-bit hash
    collisions. Text is split on ASCII whitespace, with A-Z lowercased; a text with fewer than
    ``shingle_words`` words forms a single shingle.

    Texts that are null or contain no words have no links. Rows with a null id are dropped. Rows with the
    same id are treated as one document, represented by the text with the minimum hash.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs at least one word, and percent must be from 1 to 100"
        )
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    texts = texts.filter(col("doc_id").isNotNull())

    def build_groups() -> DataFrame:
        summaries = materialize(summarize_shingles(texts, shingle_words), "summaries")
        members = summaries.groupBy("doc_id").agg(
            F.min(struct("text_hash", "fingerprint", "size")).alias("text")
        )
        members = materialize(members.select("doc_id", "text.*"), "members")
        key_aggs = F.min("doc_id").alias("id"), min_by("text_hash", "doc_id").alias(
            "text_hash"
        )
        sets = (
            members.filter("size > 0")
            .groupBy("fingerprint", "size")
            .agg(*key_aggs, count("*").alias("copies"))
        )
        sets = materialize(sets, "sets")

        def build_candidates() -> DataFrame:
            join_keys = ["doc_id", "text_hash"]
            representatives = sets.withColumnRenamed("id", "doc_id")
            duplicates = materialize(
                summaries.select(*join_keys)
                .distinct()
                .join(representatives, join_keys, "left_anti"),
                "copies",
            )
            deduplicated = join_on(texts, duplicates, join_keys, "left_anti", "small")
            set_sizes = sets.select("id", "size", "copies")
            return with_shared_shingles(
                deduplicated,
                set_sizes,
                find_hot_shingles(summaries),
                shingle_words,
                percent,
            )

        grouped = sets.join(
            _link_sets(
                materialize_with_cleanup(spark, "linkable", build_candidates),
                percent,
                tile_shingles,
            ),
            "id",
            "left",
        )
        return members.join(grouped, ["fingerprint", "size"], "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("least", "id", "doc_id").alias("component_id"),
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
        )

    return materialize_with_cleanup(spark, "groups", build_groups)


def deduplicate_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Keep the rows with the minimum id in each near-duplicate group, plus rows with no words or a null id."""
    groups = find_near_duplicate_groups(documents, shingle_words, percent)
    duplicate_ids = groups.filter("doc_id > component_id").select(
        col("doc_id").cast(documents.schema["doc_id"].dataType)
    )
    deduplicated = join_on(documents, duplicate_ids, ["doc_id"], "left_anti", "small")
    return deduplicated.to(documents.schema)
