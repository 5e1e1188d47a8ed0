"""Tests for word tokenization, the forward-backward algorithm and training data sampling."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.llm.crf import Posterior
from millrace.llm.sampling import SampleBounds, draw_stratified_sample
from millrace.llm.words import tokenize_words


def test_tokenizer_keeps_letters_with_their_combining_marks():
    texts = ["Hello, wörld-2go!", "", "́ 12", "हिन्दी HELLO"]
    words = tokenize_words(texts)
    actual = [
        texts[index][start:end]
        for index, start, end in zip(words.tokens.owners(), words.starts, words.ends)
    ]
    assert actual == ["Hello", "wörld", "go", "हिन्दी", "HELLO"]
    assert words.tokens.values.tolist() == [0, 1, 2, 3, 0]


def test_posterior_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = [1, 6, 5, 2, 6, 6, 3, 6]
    scores = rng.normal(size=(3, sum(lengths)))
    transitions = rng.normal(size=(3, 3))
    starts = np.cumsum([0, *lengths[:-1]])
    marginals = np.zeros_like(scores)
    counts = np.zeros((3, 3))
    for start, length in zip(starts, lengths):
        indices, paths = start + np.arange(length), list(
            product(range(3), repeat=length)
        )
        weights = np.exp(
            [
                scores[path, indices].sum()
                + sum(transitions[x] for x in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, indices] += probability
            np.add.at(counts, (list(path[:-1]), list(path[1:])), probability)
    posterior = Posterior(scores, np.isin(np.arange(sum(lengths)), starts), transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.transition_counts() == pytest.approx(counts)


def test_evidence_propagates_across_long_sequence():
    scores = np.zeros((2, 500))
    scores[1, 0] = 3
    marginals = Posterior(scores, np.arange(500) == 0, 40 * np.eye(2)).marginals()
    assert marginals[1] == pytest.approx(1 / (1 + np.exp(-3)))


def test_sample_is_bounded_balanced_and_independent_of_partitioning(documents):
    bounds = SampleBounds(documents=120, text_bytes=200_000, labels=3)
    labels_df = documents.select("doc_id", col("lang").alias("label"))
    rows, counts = draw_stratified_sample(documents, labels_df, bounds)
    assert (
        len(rows) <= 120
        and 190_000 < sum(len(row.text.encode()) for row in rows) <= 200_000
    )
    sample_counts = Counter(row.label for row in rows)
    assert (
        set(sample_counts) == set(counts)
        and len(counts) == 3
        and max(sample_counts.values()) < 0.5 * len(rows)
    )
    assert draw_stratified_sample(
        documents.repartition(5), labels_df.repartition(3), bounds
    ) == (rows, counts)
