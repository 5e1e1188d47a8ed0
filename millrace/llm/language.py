"""Word-level language identification that supports mixed-language texts.

A conditional random field (CRF) labels every word from its affixes, character n-grams, lexicon
membership and the labels of its neighbors. It is fitted on a bounded sample and then applied to whole
texts in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from millrace.llm.batches import CHUNK_BYTES, make_struct_list_array, make_text_udf
from millrace.llm.crf import CRFTagger, fit_tagger
from millrace.llm.ragged import Ragged
from millrace.llm.sampling import SampleBounds, draw_stratified_sample
from millrace.llm.words import tokenize_words

UNDETERMINED = "und"
DEFAULT_SAMPLE_BOUNDS = SampleBounds(documents=2_000, text_bytes=3 << 20)

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
_LEXICON_SIZE = 500
_LEXICON_MIN_COUNT = 3
_MEAN_SPAN_WORDS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF tagger and its languages, indexed by label."""

    languages: tuple[str, ...]
    tagger: CRFTagger

    def describe(self, texts: Sequence[str]) -> list:
        """Return each text's dominant language, that language's expected share of the words, and the language spans."""
        words = tokenize_words(texts)
        marginals = self.tagger.marginals(words)
        shares = words.tokens.sums(marginals) / np.maximum(words.tokens.lengths, 1)
        has_prediction = (words.tokens.lengths > 0) & bool(self.languages)
        language_names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        first_words, last_words = words.runs(labels)
        spans = make_struct_list_array(
            first_words.offsets,
            start=words.starts[first_words.values],
            end=words.ends[last_words],
            lang=language_names.take(labels[first_words.values]),
        )
        dominant_labels = np.where(
            has_prediction, shares.argmax(axis=0), len(self.languages)
        )
        return [
            language_names.take(dominant_labels),
            np.where(has_prediction, shares.max(axis=0).round(6), 0.0),
            spans,
        ]


def fit_model(texts: Sequence[str], text_languages: Sequence[str]) -> LanguageModel:
    """Fit a language identification model on monolingual texts.

    These texts contain no language switches, so they are split into short spans and shuffled. This lets
    the CRF learn both same-language and cross-language transitions.
    """
    languages = sorted(set(text_languages))
    words = tokenize_words(texts)
    rng = np.random.default_rng(0)
    tokens = words.tokens.values
    labels = np.repeat(
        np.array([languages.index(name) for name in text_languages], int),
        words.tokens.lengths,
    )

    lexicons, hashes = [], words.spellings.hashes()
    for label in range(len(languages)):
        counts = np.bincount(tokens[labels == label])
        top_tokens = np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]
        lexicons.append(hashes[top_tokens[counts[top_tokens] >= _LEXICON_MIN_COUNT]])

    starts = np.flatnonzero(
        words.opening() | (rng.random(len(tokens)) < 1 / _MEAN_SPAN_WORDS)
    )
    order = (
        Ragged(np.arange(len(tokens)), np.append(starts, len(tokens)))
        .take(rng.permutation(len(starts)))
        .values
    )
    shuffled_tokens = Ragged.from_lengths(tokens[order], [len(tokens)])
    tagger = fit_tagger(
        words.spellings,
        shuffled_tokens,
        labels[order],
        max(len(languages), 1),
        lexicons,
    )
    return LanguageModel(tuple(languages), tagger)


def train(
    documents: DataFrame,
    label_col: str = "lang",
    bounds: SampleBounds = DEFAULT_SAMPLE_BOUNDS,
) -> LanguageModel:
    """Train on a sample of whole texts, limited by ``bounds``, with language labels from ``label_col``.

    Rows with a null id, text or label are ignored. A model trained on no data always predicts ``und``.
    """
    rows, _ = draw_stratified_sample(
        documents,
        documents.select("doc_id", col(label_col).cast("string").alias("label")),
        bounds,
    )
    return fit_model([row.text for row in rows], [row.label for row in rows])


def detect_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct column with the language prediction for the full text, without truncation.

    - ``lang_pred``: the language with the largest expected share of the words; ties are broken by name.
    - ``score``: that language's expected share of the words, from 0 to 1.
    - ``spans``: the single-language spans, as zero-based character offsets with an exclusive ``end``.

    A text that is null or has no letters yields ``und``, 0 and no spans.
    """
    return make_text_udf(
        model.describe,
        _PREDICTION_SCHEMA,
        2 * CHUNK_BYTES // max(len(model.languages), 4),
    )(text)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose dominant language scores at least ``min_score`` and is in ``languages``, if given.

    Texts that are null or have no letters are dropped; duplicate rows are kept or dropped together. If the
    model has no languages and ``languages`` is not given, every text that contains a letter is kept.
    """
    if not model.languages and languages is None:
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = detect_language("text", model)
    allowed_languages = list(model.languages if languages is None else languages)
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
