"""Word tokenization with character offsets, and spelling features for the taggers."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from millrace.llm.ragged import Ragged, run_start_mask, mix

AFFIX_LENGTHS = range(3, 7)
MAX_NGRAM_LENGTH = 3

# A pair of arrays: the indices of the words that have the feature, and a 64-bit hash for each.
Feature = tuple[np.ndarray, np.ndarray]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words.

    ``spellings`` holds the code points of each distinct lowercased word, and ``tokens`` holds each text as
    indices into ``spellings``. ``starts`` and ``ends`` are each token's character offsets within its text.
    """

    spellings: Ragged
    tokens: Ragged
    starts: np.ndarray
    ends: np.ndarray

    def opening(self) -> np.ndarray:
        """Return a mask marking the first token of each text."""
        return run_start_mask(self.tokens.owners())

    def runs(self, labels: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the first token indices (grouped by text) and last token indices of runs with the same label."""
        run_starts = Ragged(np.arange(len(labels)), self.tokens.offsets).keep(
            run_start_mask(labels) | self.opening()
        )
        return run_starts, np.append(run_starts.values, len(labels))[1:] - 1


def tokenize_words(texts: Sequence[str]) -> TokenizedTexts:
    """Tokenize texts into runs of Unicode letters. Combining marks attach to the preceding letter."""
    characters = Ragged.from_strings([f"{text} " for text in texts])
    code_points = characters.values
    counts = np.bincount(code_points)
    is_letter, is_mark = np.zeros((2, len(counts)), bool)
    lowercase = np.zeros(len(counts), np.uint32)
    for code in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code))[0]
        is_letter[code], is_mark[code], lowercase[code] = (
            category == "L",
            category == "M",
            ord(chr(code).lower()[0]),
        )
    in_word = is_letter[code_points]
    if is_mark.any():
        in_word = in_word[
            np.maximum.accumulate(
                np.where(is_mark[code_points], 0, np.arange(len(code_points)))
            )
        ]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    spellings, word_ids = Ragged.from_lengths(
        lowercase[code_points[in_word]], ends - starts
    ).distinct()
    tokens = Ragged(word_ids, np.searchsorted(starts, characters.offsets))
    text_starts = np.repeat(characters.offsets[:-1], tokens.lengths)
    return TokenizedTexts(spellings, tokens, starts - text_starts, ends - text_starts)


def word_and_affix_features(spellings: Ragged) -> Iterator[Feature]:
    """Yield the whole-word feature, followed by prefix and suffix features."""
    yield np.arange(len(spellings)), spellings.hashes()
    lengths = spellings.lengths
    for anchors, step in ((spellings.offsets[:-1], 1), (spellings.offsets[1:] - 1, -1)):
        word_ids = np.arange(len(spellings))
        hashes = mix(np.full(len(spellings), step))
        for length in range(1, AFFIX_LENGTHS.stop):
            has_affix = lengths[word_ids] >= length
            word_ids = word_ids[has_affix]
            hashes = (
                hashes[has_affix]
                + spellings.values[anchors[word_ids] + step * (length - 1)]
            ) * _HASH_MULTIPLIER
            if length in AFFIX_LENGTHS:
                yield word_ids, hashes


def character_ngram_features(spellings: Ragged) -> Iterator[Feature]:
    """Yield character n-gram features up to ``MAX_NGRAM_LENGTH``, padding each word with a space on both sides."""
    boundaries = np.repeat(spellings.offsets, 2)[1:-1]
    padded = Ragged.from_lengths(
        np.insert(spellings.values, boundaries, ord(" ")), spellings.lengths + 2
    )
    word_ids = padded.owners()
    hashes = np.zeros(len(padded.values) + 1, np.uint64)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + padded.values[length - 1 :]) * _HASH_MULTIPLIER
        in_same_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
        yield word_ids[length - 1 :][in_same_word], hashes[in_same_word]


def lexicon_features(
    spellings: Ragged, lexicons: Sequence[np.ndarray]
) -> Iterator[Feature]:
    """Yield one membership feature per lexicon. Each lexicon is an array of word hashes."""
    hashes = spellings.hashes() if lexicons else None
    for lexicon_id, lexicon in enumerate(lexicons):
        word_ids = np.flatnonzero(np.isin(hashes, lexicon))
        yield word_ids, mix(np.full(len(word_ids), lexicon_id))
