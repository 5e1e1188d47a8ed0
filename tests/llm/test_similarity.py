"""Tests for the Jaccard similarity join and near-duplicate groups, checked against brute-force comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import shingles, similarity
from millrace.llm.components import find_connected_components
from millrace.llm.ragged import Ragged
from millrace.llm.skip_join import ShingleSets, SkipIndex, find_similar_sets
from millrace.llm.tiles import cogroup_in_tiles
from millrace.sources.inline import create_dataframe
from tests.llm.support import LONG_TEXT, make_corpus, prose
from tests.support import to_multiset


def is_similar(a: set, b: set, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def generate_near_duplicate_texts(seed: int, count: int) -> list[str]:
    """Generate texts with a wide range of similarities, mostly by changing a few words in earlier texts."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = (
            rng.choice(texts).split()
            if i % 25
            else prose(i, rng.randint(1, 40), "ab").split()
        )
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(2)] = prose(
                rng.randrange(9), rng.randrange(3), "ab"
            ).split()
        texts.append(" ".join(words))
    return texts


def brute_force_groups(texts: list[str], width: int, percent: int) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in tokenized
    ]
    adjacency = [
        [j for j, b in enumerate(sets) if j != i and is_similar(a, b, percent)]
        for i, a in enumerate(sets)
    ]
    labels = list(range(len(sets)))
    while (
        new_labels := [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ) != labels:
        labels = new_labels
    return [(i, len(sets[i]), labels[i], len(adjacency[i])) for i in range(len(sets))]


def as_sets(sets: list[set], omitted: set = frozenset()) -> ShingleSets:
    shingle_lists = pa.array(
        [sorted(members - omitted) for members in sets], pa.list_(pa.int64())
    )
    return ShingleSets(
        Ragged.from_lists(shingle_lists), np.array([len(members) for members in sets])
    )


@pytest.mark.parametrize("percent", [30, 60, 75, 100])
def test_tile_join_matches_brute_force(percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(60), rng.randint(3, 25))) for _ in range(40)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(200), rng.randrange(3)))
        for _ in range(200)
    ]
    singletons = {
        member
        for member, count in Counter(x for members in sets for x in members).items()
        if count == 1
    }
    shingle_sets = as_sets(sets, singletons)
    actual = {
        i: set(matches) - {i}
        for i, matches in find_similar_sets(shingle_sets, shingle_sets, percent)
    }
    assert actual == {
        i: {j for j, b in enumerate(sets) if is_similar(a, b, percent)} - {i}
        for i, a in enumerate(sets)
    }


def test_positional_filter_prunes_candidates():
    early_match = {2, *range(10, 17)}
    late_match = {0, 1, 2, *range(10, 15)}
    assert SkipIndex(as_sets([late_match, early_match]), 20, 75).candidates(
        np.array(sorted(early_match)), 8
    ).tolist() == [1]


def test_near_duplicates_reuse_one_index_probe(monkeypatch):
    calls, original_probe = [], SkipIndex.candidates
    monkeypatch.setattr(
        SkipIndex, "candidates", lambda *args: calls.append(1) or original_probe(*args)
    )
    sets = as_sets([set(range(100)) - {i} for i in range(50)])
    assert [len(matches) for _, matches in find_similar_sets(sets, sets, 75)] == [
        50
    ] * 50
    assert len(calls) == 1


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles", "hot_count"),
    [(5, 75, 1 << 19, 1_000), (2, 60, 150, 4)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, width, percent, tile_shingles, hot_count
):
    monkeypatch.setattr(shingles, "_LEAST_HOT_COUNT", hot_count)
    texts = generate_near_duplicate_texts(width, 400)
    groups_df = similarity.find_near_duplicate_groups(
        make_corpus(spark, enumerate(texts)), width, percent, tile_shingles
    )
    assert sorted(groups_df.collect()) == brute_force_groups(texts, width, percent)


def test_pages_sharing_a_template_are_joined_as_one_set(spark, monkeypatch):
    long_template = prose(1, 40)
    short_template = prose(2, 20)
    other_template = prose(3, 20)
    texts = [f"{long_template} page{n}" for n in range(150)] + [
        f"{prose(4, 2)} {long_template}",
        f"{long_template} page0",
        short_template,
    ]
    texts += [
        f"{template} {prose(seed, 4)}"
        for seed, template in enumerate([short_template, other_template] * 10, 10)
    ]
    set_counts, original = [], similarity._placements
    monkeypatch.setattr(
        similarity,
        "_placements",
        lambda sets, p: set_counts.append(sets.count()) or original(sets, p),
    )
    assert sorted(
        similarity.find_near_duplicate_groups(
            make_corpus(spark, enumerate(texts))
        ).collect()
    ) == brute_force_groups(texts, 5, 75)
    assert set_counts == [5]


def test_only_ascii_letters_and_ascii_whitespace_are_normalized():
    sets = shingles.build_shingle_sets(
        pa.array([" A\x0bb\r\nc\x0c", "a b\tc", "a b\xa0c", "a b\x1fc", "é", "É"]), 5
    )
    assert sets.distinct()[1].tolist() == [0, 0, 1, 2, 3, 4]


def test_edge_case_rows(spark, odd):
    extra_df = make_corpus(
        spark,
        [
            (20, ""),
            (21, "ONE"),
            (22, f"{LONG_TEXT} more"),
            (23, "a text without an id"),
        ],
    )
    corpus_df = odd.unionByName(extra_df, allowMissingColumns=True)
    actual = to_multiset(similarity.find_near_duplicate_groups(corpus_df))
    assert actual.total() == 14 and {
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (20, 0, 20, 0),
        (6, 1, 6, 0),
    } < set(actual)
    expected_matches = {
        (5, 1, 5, 1),
        (21, 1, 5, 1),
        (22, 119_997, 22, 1),
        (2**62, 119_996, 22, 1),
    }
    assert {row for row in actual if row[3]} == expected_matches
    assert to_multiset(similarity.deduplicate_documents(corpus_df)) == to_multiset(
        x for x in corpus_df.collect() if x.doc_id not in (21, 2**62)
    )


def test_empty_table(empty):
    assert similarity.find_near_duplicate_groups(empty).isEmpty()


def test_connected_components_of_long_chains(spark):
    nodes = random.Random(0).sample(range(200), 200)
    chains = nodes[:120], nodes[120:]
    edges = create_dataframe(
        spark,
        [pair for chain in chains for pair in zip(chain, chain[1:])],
        "a bigint, b bigint",
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node > min(chain)
    ]
    assert to_multiset(find_connected_components(edges)) == to_multiset(expected)


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    df = spark.range(900).selectExpr("id", "greatest(id, 599) AS key", "1 AS weight")
    tiles = cogroup_in_tiles(df, df, "key", 100)
    sizes = tiles.applyInArrow(
        lambda a, b: pa.table({"a": [len(a)], "b": [len(b)]}), "a long, b long"
    ).collect()
    assert (
        sum(a * b for a, b in sizes) == 600 * 600 + 300 and max(map(max, sizes)) < 150
    )
