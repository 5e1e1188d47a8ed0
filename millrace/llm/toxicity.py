"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on token labels, taken from annotated spans where available and otherwise inferred from
document labels. Its marginals identify toxic words, and a logistic regression maps their count and proportion
to a document score. Scoring is a single pass over the full texts and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.llm.batches import (
    CHUNK_BYTES,
    make_struct_list_array,
    split_ranges_by_size,
    make_text_udf,
)
from millrace.llm.crf import CRFTagger, fit_tagger
from millrace.llm.ragged import mix
from millrace.llm.sampling import SampleBounds, draw_stratified_sample
from millrace.llm.words import TokenizedTexts, tokenize_words, word_and_affix_features

DEFAULT_SAMPLE_BOUNDS = SampleBounds(documents=3_000, text_bytes=6 << 20)

Spans = Sequence[tuple[int, int]]

_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)
_CHUNK_BYTES = CHUNK_BYTES // 2
# A word or affix indicates toxicity only if it is at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 10
_SMOOTHING_WORDS = 50
_L2_PENALTY = 0.01


def _evidence(words: TokenizedTexts, toxic_probs: np.ndarray) -> np.ndarray:
    """Build the scoring features: an intercept and the log-scaled count and smoothed percentage of toxic words.

    Marginals are squared so that low probabilities do not accumulate over a long text.
    """
    count = words.tokens.sums(toxic_probs**2)
    percentage = 100 * count / (words.tokens.lengths + _SMOOTHING_WORDS)
    return np.stack(
        [np.ones(len(count)), np.log1p(count), np.log1p(percentage)], axis=1
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic word tagger and document score weights. The weights are ``None`` if no training token was toxic."""

    tagger: CRFTagger
    score_weights: np.ndarray | None

    def describe(self, texts: Sequence[str]) -> list:
        """Return each text's score and its spans of words with a toxicity probability above 0.5."""
        words = tokenize_words(texts)
        if self.score_weights is None:
            toxic_probs = np.zeros(len(words.starts))
            scores = np.zeros(len(texts))
        else:
            toxic_probs = self.tagger.marginals(words)[1]
            scores = _sigmoid(_evidence(words, toxic_probs) @ self.score_weights) * (
                words.tokens.lengths > 0
            )
        first_tokens, last_tokens = words.runs(toxic_probs > 0.5)
        max_probs = np.maximum.reduceat(toxic_probs, first_tokens.values)
        is_toxic_span = max_probs > 0.5
        first_tokens = first_tokens.keep(is_toxic_span)
        spans = make_struct_list_array(
            first_tokens.offsets,
            start=words.starts[first_tokens.values],
            end=words.ends[last_tokens[is_toxic_span]],
            probability=max_probs[is_toxic_span].round(6),
        )
        return [scores.round(6), spans]


def _novel_text_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag texts with enough unseen trigrams, so near-duplicates of a toxic text do not mark all its words toxic."""
    tokens = words.tokens.values.astype(np.uint64)
    trigrams = mix(mix(mix(tokens) + np.roll(tokens, 1)) + np.roll(tokens, 2))
    is_new = np.zeros(len(tokens))
    is_new[np.unique(trigrams, return_index=True)[1]] = 1
    return words.tokens.sums(is_new) >= words.tokens.lengths / 4


def _toxic_vocab_mask(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Flag vocabulary entries where the word or one of its affixes is significantly overrepresented in toxic texts."""
    vocab_size = len(words.spellings)
    text_ids = words.tokens.owners()
    text_word_pairs = np.unique(
        (text_ids * vocab_size + words.tokens.values)[_novel_text_mask(words)[text_ids]]
    )
    text_ids, word_ids = np.divmod(text_word_pairs, max(vocab_size, 1))
    if len(np.unique(is_toxic[text_ids])) < 2:
        return np.zeros(vocab_size, bool)
    base_rate = is_toxic[text_ids].mean()
    feature_word_ids, hashes = map(
        np.concatenate, zip(*word_and_affix_features(words.spellings))
    )
    feature_ids = np.unique(hashes, return_inverse=True)[1]
    total_counts = np.bincount(
        feature_ids, np.bincount(word_ids, minlength=vocab_size)[feature_word_ids]
    )
    toxic_counts = np.bincount(
        feature_ids,
        np.bincount(word_ids, is_toxic[text_ids], vocab_size)[feature_word_ids],
    )

    lift = (toxic_counts / base_rate) / (
        (total_counts - toxic_counts + 0.5) / (1 - base_rate)
    )
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (np.maximum(total_counts, 1) * rate))
        for count, rate in (
            (toxic_counts, base_rate),
            (total_counts - toxic_counts, 1 - base_rate),
        )
    )
    n_comparisons = len(total_counts) - np.searchsorted(
        np.sort(total_counts), total_counts
    )
    is_significant = (lift >= _MIN_LIFT) & (
        log_likelihood_ratio > np.log(n_comparisons)
    )
    return np.bincount(feature_word_ids, is_significant[feature_ids], vocab_size) > 0


def label_tokens(
    words: TokenizedTexts, is_toxic: np.ndarray, spans: Sequence[Spans | None]
) -> np.ndarray:
    """Label each token 1 or 0 from annotated spans, falling back to toxic vocabulary matches in toxic texts."""
    labels = (
        _toxic_vocab_mask(words, is_toxic)[words.tokens.values]
        & is_toxic[words.tokens.owners()]
    )
    for text_id, text_spans in enumerate(spans):
        if text_spans is not None:
            token_slice = slice(*words.tokens.offsets[text_id : text_id + 2])
            labels[token_slice] = False
            for start, end in text_spans:
                labels[token_slice] |= (words.starts[token_slice] < end) & (
                    words.ends[token_slice] > start
                )
    return labels.astype(int)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    for _ in range(30):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * sample_weights * predicted * (1 - predicted)
        ) @ features + ridge
        weights += np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (labels - predicted)) - ridge @ weights,
        )
    return weights


def fit_model(
    texts: Sequence[str],
    doc_labels: Sequence[bool],
    spans: Sequence[Spans | None] = (),
    toxic_rate: float | None = None,
) -> ToxicityModel:
    """Fit a model on labeled texts. ``toxic_rate`` is the fraction of toxic documents in the source population."""
    words = tokenize_words(texts)
    is_toxic = np.array(doc_labels, bool)
    token_labels = label_tokens(words, is_toxic, spans)
    tagger = fit_tagger(words.spellings, words.tokens, token_labels, 2)
    if not token_labels.any():
        return ToxicityModel(tagger, None)
    observed_rate = is_toxic.mean()
    rate = observed_rate if toxic_rate is None else toxic_rate
    sample_weights = np.where(is_toxic, rate, 1 - rate) / np.where(
        is_toxic, observed_rate, 1 - observed_rate
    )
    chunks = (
        tokenize_words(texts[a:b])
        for a, b in split_ranges_by_size(np.array([*map(len, texts)]), _CHUNK_BYTES)
    )
    features = np.concatenate(
        [_evidence(chunk, tagger.marginals(chunk)[1]) for chunk in chunks]
    )
    return ToxicityModel(tagger, _fit_logistic(features, is_toxic, sample_weights))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    spans: str | None = None,
    sample_bounds: SampleBounds = DEFAULT_SAMPLE_BOUNDS,
) -> ToxicityModel:
    """Train on a sample of full texts, limited by ``sample_bounds`` and joined to ``labels`` on ``doc_id``.

    ``label_col`` names the 0/1 column in ``labels``. ``spans`` optionally names an ``array<struct<start, end>>``
    column of toxic character ranges, null for unannotated rows. Rows with a null id, text or label are
    ignored. If no toxic words are identified, the model scores every text as 0.
    """
    annotations = (
        col(spans) if spans else lit(None).cast("array<struct<start: int, end: int>>")
    )
    annotations = F.filter(annotations, lambda span: span["start"] < span["end"])
    labels = labels.select(
        "doc_id",
        col(label_col).cast("boolean").alias("label"),
        annotations.alias("spans"),
    )
    rows, label_counts = draw_stratified_sample(documents, labels, sample_bounds)
    return fit_model(
        [row.text for row in rows],
        [row.label for row in rows],
        [row.spans and [(span.start, span.end) for span in row.spans] for row in rows],
        label_counts.get(True, 0) / max(sum(label_counts.values()), 1),
    )


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score a text without truncation and return a struct column.

    - ``score``: the probability that the text is toxic.
    - ``spans``: the toxic spans, as zero-based character offsets with an exclusive ``end``, each with
      the maximum probability among its words.

    A text that is null or contains no letters gets a score of 0 and no spans.
    """
    return make_text_udf(model.describe, _PREDICTION_SCHEMA, _CHUNK_BYTES)(text)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below ``threshold``. Null and empty texts are kept; duplicate rows get the same result."""
    return documents.filter(score_toxicity("text", model)["score"] < threshold)
