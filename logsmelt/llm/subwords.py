"""A fastText-style linear softmax classifier over mean character n-gram embeddings (Joulin et al., EACL 2017).

Each word is a bag of n-grams, including start and end markers, and its vector is the sum of their embeddings. A
spelling unseen in training still shares most n-grams with the original word. N-grams are hashed into buckets, and only
selected buckets have an embedding.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logsmelt.llm.batches import (
    Words,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    to_utf8_buffers,
)

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Smooth the mean as if each text had this many extra zero-vector words, to reduce noise for short texts.
_PADDING_WORDS = 50
# Scale frequencies to this many words, so that a discriminative word has a weight near one.
_PER_WORDS = 100


class Subwords:
    """Per-text word counts and the n-gram hash buckets of each distinct word."""

    def __init__(self, texts: pa.Array):
        words = Words.folded(texts)
        encoded = words.values.dictionary_encode()
        pair_keys, self.counts = np.unique(
            offsets_to_group_ids(words.offsets) << 32 | encoded.indices.to_numpy(),
            return_counts=True,
        )
        self.texts = pair_keys >> 32
        self.words = pair_keys & 0xFFFFFFFF
        self.n_texts = len(texts)
        self.n_words = len(encoded.dictionary)
        self.owners, self.buckets = _extract_ngrams(
            encoded.dictionary.cast(pa.string())
        )

    def bags(self, bucket_index: np.ndarray) -> "Bags":
        """Build n-gram bags weighted by each word's relative frequency, skipping buckets mapped to -1."""
        rows = bucket_index[self.buckets]
        by_word = np.flatnonzero(rows >= 0)[
            np.argsort(self.owners[rows >= 0], kind="stable")
        ]
        offsets = sizes_to_offsets(
            np.bincount(self.owners[by_word], minlength=self.n_words)
        )
        weights = (
            self.counts
            * _PER_WORDS
            / (np.bincount(self.texts, self.counts)[self.texts] + _PADDING_WORDS)
        )

        sizes = np.diff(offsets)[self.words]
        entries = (
            np.repeat(self.texts, sizes) << 32
            | rows[by_word][concat_ranges(offsets[self.words], sizes)]
        )
        entries, inverse = np.unique(entries, return_inverse=True)
        return Bags(
            self.n_texts,
            entries >> 32,
            entries & 0xFFFFFFFF,
            np.bincount(inverse, np.repeat(weights, sizes)),
        )


class Bags(NamedTuple):
    """A sparse COO matrix holding the weight of each embedding row in each text's average."""

    n_texts: int
    texts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def average(self, row_vectors: np.ndarray) -> np.ndarray:
        """Return the weighted average of `row_vectors` for each text."""
        sums = [
            np.bincount(self.texts, self.weights * column[self.rows], self.n_texts)
            for column in row_vectors.T
        ]
        return np.column_stack(sums)

    def distribute(self, text_vectors: np.ndarray, n_rows: int) -> np.ndarray:
        """Apply the transpose of `average`, mapping text vectors back to embedding rows."""
        return np.column_stack(
            [
                np.bincount(self.rows, self.weights * column[self.texts], n_rows)
                for column in text_vectors.T
            ]
        )


class TrainingConfig(NamedTuple):
    """Embedding size and Adam settings. The objective is summed log loss plus `l2` times half the squared weights."""

    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.05
    l2: float = 1.0
    seed: int = 0


class SubwordModel(NamedTuple):
    """The selected buckets, their embeddings in the same order, and a two-class softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        buckets: np.ndarray,
        bags: Bags,
        labels: np.ndarray,
        class_weights: np.ndarray,
        config: TrainingConfig,
    ) -> "SubwordModel":
        """Fit the embeddings and softmax layer jointly. With no training texts, both classes are equally likely."""
        targets = np.eye(2)[labels]
        weights = class_weights[labels, None]
        output = np.random.default_rng(config.seed).normal(
            0, config.dimensions**-0.5, (config.dimensions, 2)
        )
        model = cls(
            buckets,
            np.zeros((len(buckets), len(output))),
            output,
            np.log((targets * weights).sum(axis=0) + 1),
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model[1:]] for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            # Both layers are linear, so multiply them first and pass the narrower product through the sparse matrix.
            errors = (
                _softmax(bags.average(model.embeddings @ output) + model.bias) - targets
            ) * weights
            row_gradients = bags.distribute(errors, len(buckets))
            decay = [config.l2 * model.embeddings, config.l2 * output, 0]
            gradients = map(
                np.add,
                [
                    row_gradients @ output.T,
                    model.embeddings.T @ row_gradients,
                    errors.sum(axis=0),
                ],
                decay,
            )
            step_size = (
                config.learning_rate
                * (1 - step / config.steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, first_moment, second_moment in zip(
                model[1:], gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        return model

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return _softmax(bags.average(self.embeddings) @ self.output + self.bias)[:, 1]


def build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Map every hash bucket to its index in `buckets`, or -1 if absent."""
    rows = np.full(1 << BUCKET_BITS, -1, np.int32)
    rows[buckets] = np.arange(len(buckets))
    return rows


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    delimited = pc.binary_join_element_wise("<", words, ">", "")
    code_points = np.frombuffer(
        to_utf8_buffers(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_ids = offsets_to_group_ids(
        sizes_to_offsets(pc.utf8_length(delimited).to_numpy())
    )
    hashes = np.zeros(len(code_points), np.uint64)
    ngrams = []
    for size in range(1, NGRAM_SIZES.stop):
        last_chars = code_points[size - 1 :]
        hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            starts = np.flatnonzero(word_ids[: len(last_chars)] == word_ids[size - 1 :])
            ngrams.append(
                (word_ids[starts], (hashes[starts] >> 64 - BUCKET_BITS).view(np.int64))
            )
    return tuple(map(np.concatenate, zip(*ngrams)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
