"""A small convolutional text classifier in NumPy (Kim, 2014).

Words are hashed into an embedding table, filters of several widths are convolved over the full
text, and each filter's maximum activation feeds a logistic output. Global max pooling gives a
phrase the same weight in a long text as in a short one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from xxhash import xxh3_64_intdigest

_WORD_PATTERN = re.compile(r"\w+")
_PADDING = 0
_WINDOWS_PER_MATMUL = 1 << 13

# Additive smoothing pseudo-count, in documents. Dampens words seen in only one class.
_PRIOR_DOCUMENTS = 3


@dataclass(frozen=True)
class TextCnnConfig:
    """Architecture and training hyperparameters."""

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_lengths: tuple[int, ...] = (4, 6)
    steps: int = 10_000
    learning_rate: float = 0.02
    seed: int = 0


class TextCnn:
    """A text CNN that represents each word as the sum of its word and prefix embeddings."""

    def __init__(self, design: TextCnnConfig):
        self.design = design
        self._random = np.random.default_rng(design.seed)
        self._span = max(design.widths)
        # All filters are stored at the maximum width; narrower ones are zero-padded.
        widths = np.repeat(design.widths, design.filters_per_width)
        self._in_use = (
            np.repeat(np.arange(self._span), design.dimensions) < widths[:, None]
        )
        self.embeddings = np.zeros((design.buckets, design.dimensions), np.float32)
        self.filters = self._noise(0.3, self._in_use.shape) * self._in_use
        self.filter_biases = np.zeros(len(widths), np.float32)
        self.weights = np.zeros(len(widths), np.float32)
        self.bias = 0.0

    def score(self, text: str) -> float:
        """Return the probability of the positive class."""
        activations, _ = self._pooled(self._hashed(text), None)
        return self._output(activations)

    def fit(self, texts: Sequence[str], labels: Sequence[bool]) -> TextCnn:
        """Train with stochastic gradient descent and class-balanced sampling.

        If either class has no examples, training is skipped and every score is near 0.
        """
        hashed = [self._hashed(text) for text in texts]
        classes = [
            [ids for ids, y in zip(hashed, labels) if y == label] for label in (0, 1)
        ]
        if not all(classes):
            self.bias = -10.0
            return self
        leakage = self._initialise(*classes)
        steps, argmax_cache = self.design.steps, {}
        for step in range(steps):
            label = step % 2
            lr = self.design.learning_rate * (1 - step / steps)
            idx = self._random.integers(len(classes[label]))
            ids = classes[label][idx]
            activations, starts = self._pooled(
                ids, leakage[label], argmax_cache.get((label, idx))
            )
            self._descend(
                self._windows_at(ids, starts), activations, leakage[label], label, lr
            )
            argmax_cache[label, idx] = starts
        return self

    def _noise(self, scale: float, shape: tuple[int, ...]) -> np.ndarray:
        return scale * self._random.standard_normal(shape, np.float32)

    def _hashed(self, text: str) -> np.ndarray:
        """Hash words and their stems to bucket ids, padded so that each word starts a window."""
        words = _WORD_PATTERN.findall(text.lower())
        stems = [
            map(itemgetter(slice(length)), words) for length in self.design.stem_lengths
        ]
        ids = np.full((1 + len(stems), len(words) + self._span), _PADDING, np.int32)
        for row, tokens in zip(ids, (words, *stems)):
            hashes = np.fromiter(
                map(xxh3_64_intdigest, map(str.encode, tokens)), np.uint64
            )
            row[: len(words)] = 1 + hashes % np.uint64(self.design.buckets - 1)
        return ids

    def _embedded(self, ids: np.ndarray, leakage: np.ndarray | None) -> np.ndarray:
        vectors = self.embeddings.take(ids, axis=0).sum(axis=0)
        if leakage is not None:
            vectors[..., 0] -= leakage.take(ids).sum(axis=0)
        return vectors

    def _windows_at(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return ids[:, starts[:, None] + np.arange(self._span)]

    def _pooled(
        self,
        ids: np.ndarray,
        leakage: np.ndarray | None,
        cached_starts: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the word offset of its window.

        Training visits each text many times. After the first visit, only the previous argmax
        windows (``cached_starts``) and one random chunk are evaluated, so the cost of a step does
        not grow with text length.
        """
        pooled = np.full(len(self.filters), -np.inf, np.float32)
        starts = np.zeros(len(self.filters), np.int64)
        chunk_starts = range(0, ids.shape[1] - self._span + 1, _WINDOWS_PER_MATMUL)
        if cached_starts is not None and len(chunk_starts) > 1:
            cached_windows = self._embedded(
                self._windows_at(ids, cached_starts), leakage
            )
            pooled = (self.filters * cached_windows.reshape(self.filters.shape)).sum(
                axis=1
            )
            starts = cached_starts
            chunk_starts = [self._random.choice(chunk_starts)]
        for chunk_start in chunk_starts:
            chunk_end = chunk_start + _WINDOWS_PER_MATMUL + self._span - 1
            vectors = self._embedded(ids[:, chunk_start:chunk_end], leakage)
            n_windows = len(vectors) - self._span + 1
            windows = np.hstack([vectors[i : i + n_windows] for i in range(self._span)])
            feature_maps = self.filters @ windows.T
            argmax = feature_maps.argmax(axis=1)
            chunk_max = feature_maps[np.arange(len(argmax)), argmax]
            starts = np.where(chunk_max > pooled, chunk_start + argmax, starts)
            pooled = np.maximum(chunk_max, pooled)
        return np.maximum(pooled + self.filter_biases, 0), starts

    def _output(self, activations: np.ndarray) -> float:
        return (1 + math.tanh((float(self.weights @ activations) + self.bias) / 2)) / 2

    def _initialise(
        self, negatives: list[np.ndarray], positives: list[np.ndarray]
    ) -> np.ndarray:
        """Initialise embedding dimension 0 with each word's positive-to-negative log-count ratio.

        Gradients reach only the windows selected by max pooling. With purely random weights, the
        few discriminative words in a long text are rarely selected and the model overfits to others.

        Returns the target leakage for each label: one text's contribution to each word's initial
        value. Training subtracts it (leave-one-out), so the filters treat a text as unseen data.
        """
        neg_counts, pos_counts = (
            np.bincount(
                np.concatenate([*map(np.unique, texts)]), minlength=self.design.buckets
            )
            for texts in (negatives, positives)
        )
        class_ratio = pos_counts.sum() / neg_counts.sum()
        neg_counts[_PADDING] = pos_counts[_PADDING] = 0

        def log_ratio(held_out_neg: int, held_out_pos: int) -> np.ndarray:
            observed = np.maximum(pos_counts - held_out_pos, 0)
            expected = np.maximum(neg_counts - held_out_neg, 0) * class_ratio
            return np.log((observed + _PRIOR_DOCUMENTS) / (expected + _PRIOR_DOCUMENTS))

        frequent = np.flatnonzero(neg_counts + pos_counts > 1)
        self.embeddings[frequent] = self._noise(
            0.05, (len(frequent), self.design.dimensions)
        )
        self.embeddings[:, 0] = log_ratio(0, 0)
        self.weights = self._noise(0.3, self.weights.shape)
        return np.float32(log_ratio(0, 0) - [log_ratio(1, 0), log_ratio(0, 1)])

    def _descend(
        self,
        ids: np.ndarray,
        activations: np.ndarray,
        leakage: np.ndarray,
        label: int,
        lr: float,
    ) -> None:
        delta = lr * (label - self._output(activations))
        filter_deltas = delta * self.weights * (activations > 0)
        windows = self._embedded(ids, leakage)

        word_deltas = (filter_deltas[:, None] * self.filters).reshape(windows.shape)
        np.add.at(self.embeddings, ids, np.stack([word_deltas] * len(ids)))
        self.embeddings[_PADDING] = 0
        self.filters += (
            filter_deltas[:, None] * windows.reshape(self.filters.shape) * self._in_use
        )
        self.filter_biases += filter_deltas
        self.weights += delta * activations
        self.bias += delta
