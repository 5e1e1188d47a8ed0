"""A linear-chain conditional random field (CRF) over words, with hashed orthographic features.

Arrays with one value per label and token have shape ``(n_labels, n_tokens)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from millrace.llm.batches import split_ranges_by_size
from millrace.llm.ragged import Ragged
from millrace.llm.words import (
    Feature,
    TokenizedTexts,
    character_ngram_features,
    lexicon_features,
    word_and_affix_features,
)

FEATURE_BITS = 18

_CHARS_PER_BATCH = 1 << 17
_TOKENS_PER_STEP = 4096
_MIN_STEPS = 100
_LEARNING_RATE = 0.2
# Word dropout rate per step. Without it, highly predictive words would leave the transition weights undertrained.
_DROPOUT = 0.2


def _forward_messages(
    emissions: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each token's normalized forward message from the preceding tokens of its sequence.

    Tokens are split into equal-length blocks that are processed in parallel, regardless of sequence length.
    Each block starts from the preceding block's final message in the previous pass, and passes repeat until
    these boundary messages converge. The result matches the exact recursion, usually after two passes.
    """
    n_labels, n_tokens = emissions.shape
    block_size = max(16, math.isqrt(n_tokens) // 4)
    n_blocks = n_tokens // block_size + 1
    padding = (0, n_blocks * block_size - n_tokens)
    emissions = np.pad(emissions, ((0, 0), padding), constant_values=1).reshape(
        n_labels, n_blocks, block_size
    )
    emissions = np.ascontiguousarray(emissions.transpose(2, 0, 1))
    start_mask = np.ascontiguousarray(
        np.pad(start_mask, padding).reshape(n_blocks, block_size).T
    )
    messages = np.empty_like(emissions)
    boundary_messages = np.full((n_labels, n_blocks), 1 / n_labels)
    while True:
        message = boundary_messages
        for step in range(block_size):
            messages[step] = np.where(start_mask[step], 1 / n_labels, message)
            message = transitions.T @ (messages[step] * emissions[step])
            message /= message.sum(axis=0)
        if np.allclose(
            message[:, :-1],
            boundary_messages[:, 1:],
            rtol=1e-10,
            atol=0,
            equal_nan=True,
        ):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_tokens]
        boundary_messages[:, 1:] = message[:, :-1]


class Posterior:
    """Forward-backward inference over concatenated sequences; ``start_mask`` marks their first tokens."""

    def __init__(
        self, scores: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
    ):
        self._opening = start_mask
        self._transitions = np.exp(transitions - transitions.max())
        self._evidence = np.exp(scores - scores.max(axis=0))
        self._forward = (
            _forward_messages(self._evidence, start_mask, self._transitions)
            * self._evidence
        )
        end_mask = np.roll(start_mask, -1)
        self._backward = _forward_messages(
            self._evidence[:, ::-1], end_mask[::-1], self._transitions.T
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each token, given the full sequence."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=0)

    def transition_counts(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward[:, :-1]
        backward = (self._evidence * self._backward)[:, 1:]
        weights = ~self._opening[1:] / (forward * (self._transitions @ backward)).sum(
            axis=0
        )
        return self._transitions * ((forward * weights) @ backward.T)


def _features(vocab: Ragged, lexicons: Sequence[np.ndarray]) -> Iterator[Feature]:
    features = chain(
        word_and_affix_features(vocab),
        character_ngram_features(vocab),
        lexicon_features(vocab, lexicons),
    )
    for word_ids, hashes in features:
        yield word_ids, (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _extract_vocab_features(vocab: Ragged, lexicons: Sequence[np.ndarray]) -> Ragged:
    vocab_features = Ragged.from_lengths(np.empty(0, np.int32), [])
    for row_range in split_ranges_by_size(vocab.lengths, _CHARS_PER_BATCH):
        word_ids, feature_ids = map(
            np.concatenate, zip(*_features(vocab.rows(*row_range), lexicons))
        )
        sorted_features = feature_ids[np.argsort(word_ids, kind="stable")].astype(
            np.int32
        )
        vocab_features = vocab_features.followed_by(
            Ragged.from_lengths(sorted_features, np.bincount(word_ids))
        )
    return vocab_features


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    return np.stack([np.bincount(keys, row, n_keys) for row in values])


@dataclass(frozen=True)
class CRFTagger:
    """A trained CRF with a weight per label and feature, and a transition weight per pair of labels."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicons: tuple[np.ndarray, ...]

    def marginals(self, texts: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability of each label at each token, given the full text."""
        scores = np.zeros((len(self.weights), len(texts.spellings)))
        for word_ids, feature_ids in _features(texts.spellings, self.lexicons):
            scores += _sum_by_key(
                word_ids, self.weights.take(feature_ids, axis=1), len(texts.spellings)
            )
        return Posterior(
            scores.take(texts.tokens.values, axis=1), texts.opening(), self.transitions
        ).marginals()


def fit_tagger(
    vocab: Ragged,
    sequences: Ragged,
    labels: np.ndarray,
    n_labels: int,
    lexicons: Sequence[np.ndarray] = (),
    epochs: int = 2,
) -> CRFTagger:
    """Fit a CRF by maximizing the conditional likelihood of ``labels`` with AdaGrad. Training is deterministic.

    ``sequences`` holds indices into ``vocab``. If there are no tokens, all weights remain zero.
    """
    vocab_features = _extract_vocab_features(vocab, lexicons)
    weights = np.zeros((n_labels, 1 << FEATURE_BITS), np.float32)
    transitions = np.zeros((n_labels, n_labels))
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    start_mask = sequences.positions() == 0
    start_mask[::_TOKENS_PER_STEP] = True
    rng = np.random.default_rng(0)
    batch_starts = rng.permutation(np.arange(0, len(labels), _TOKENS_PER_STEP))
    for start in np.tile(
        batch_starts, max(epochs, _MIN_STEPS // max(len(batch_starts), 1))
    ):
        batch = slice(start, start + _TOKENS_PER_STEP)
        word_ids, tokens = np.unique(sequences.values[batch], return_inverse=True)
        batch_features = vocab_features.take(word_ids)
        scores = batch_features.sums(
            weights.take(batch_features.values, axis=1)
        ).astype(float)
        keep_mask = rng.random(len(tokens)) >= _DROPOUT
        posterior = Posterior(
            scores.take(tokens, axis=1) * keep_mask, start_mask[batch], transitions
        )

        targets = np.eye(n_labels).take(labels[batch], axis=1)
        errors = _sum_by_key(
            tokens, (targets - posterior.marginals()) * keep_mask, len(word_ids)
        )
        feature_ids, inverse_indices = np.unique(
            batch_features.values, return_inverse=True
        )
        gradient = _sum_by_key(
            inverse_indices,
            errors.take(batch_features.owners(), axis=1),
            len(feature_ids),
        )
        weight_accumulator[:, feature_ids] += gradient**2
        weights[:, feature_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_accumulator[:, feature_ids])
        )

        gradient = (targets[:, :-1] * ~start_mask[batch][1:]) @ targets[
            :, 1:
        ].T - posterior.transition_counts()
        transition_accumulator += gradient**2
        transitions += _LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
    return CRFTagger(weights, transitions, tuple(lexicons))
