"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document's embedding
is the sum of the mean embeddings of each feature type, and a softmax layer maps it to class probabilities.
The embeddings and the output layer are trained jointly with stochastic gradient descent.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from panelspark.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    ngram_hashes,
    sums,
    top_bits,
)
from panelspark.llm.texts import NOT_WHITE_SPACE, Texts
from panelspark.llm.training import (
    TrainingSample,
    SampleLimits,
    draw_labelled_sample,
    score_documents,
)

_CHARACTER_MULTIPLIER = np.uint32(GOLDEN_GAMMA >> 32)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters. Training runs for at least ``min_steps`` steps."""

    bucket_bits: int = 18
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    epochs: int = 3
    min_steps: int = 6000
    learning_rate: float = 1.0
    seed: int = 0


class SubwordClassifier:
    """Binary classifier with an embedding table and a softmax layer. An untrained model scores every text 0.5."""

    def __init__(self, training: TrainingConfig = TrainingConfig()):
        self.training = training
        self._random = np.random.default_rng(training.seed)
        self.vectors = np.zeros(
            (2**training.bucket_bits, training.dimensions), np.float32
        )
        self.output = self._random.normal(size=(training.dimensions, 2)).astype(
            np.float32
        )
        self.bias = np.zeros(2, np.float32)

    def fit(self, sample: TrainingSample) -> "SubwordClassifier":
        """Minimize cross-entropy with per-document SGD, decaying the learning rate linearly to zero."""
        bags = [self._bag(text) for text in sample.texts]
        if not bags:
            return self
        epochs = max(self.training.epochs, -(-self.training.min_steps // len(bags)))
        order = np.concatenate(
            [self._random.permutation(len(bags)) for _ in range(epochs)]
        )
        learning_rates = np.linspace(
            self.training.learning_rate, 0, len(order), endpoint=False, dtype=np.float32
        )
        for example_index, lr in zip(order, learning_rates, strict=True):
            buckets, weights = bags[example_index]
            embeddings = self.vectors.take(buckets, axis=0)
            doc_embedding = weights @ embeddings
            grad_logits = _softmax(doc_embedding @ self.output + self.bias)
            grad_logits[sample.labels[example_index]] -= 1
            self.vectors[buckets] = embeddings - np.outer(
                weights, lr * (self.output @ grad_logits)
            )
            # The output layer uses a lower learning rate: it is updated on every step, while embedding updates are sparse.
            self.output -= np.outer(doc_embedding, lr / 10 * grad_logits)
            self.bias -= lr / 100 * grad_logits
        return self

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        logits = np.tile(self.bias.astype(float), (len(texts), 1))
        for buckets, offsets, weight in self._features(texts):
            mean_embeddings = (
                sums(self.vectors.take(buckets, axis=0), offsets)
                / np.diff(offsets).clip(1)[:, None]
            )
            logits += weight * (mean_embeddings[:, :, None] * self.output).sum(axis=1)
        return _softmax(logits)[:, 1]

    def _bag(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct hash buckets and their weights in the document embedding."""
        features = self._features([text])
        buckets, inverse = np.unique(
            np.concatenate([buckets for buckets, _, _ in features]), return_inverse=True
        )
        weights = np.concatenate(
            [
                np.full(len(buckets), weight / max(len(buckets), 1))
                for buckets, _, weight in features
            ]
        )
        return buckets.astype(np.int32), np.bincount(
            inverse, weights, len(buckets)
        ).astype(np.float32)

    def _features(
        self, texts: list[bytes]
    ) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """Return (hash buckets, per-text offsets, weight of the mean embedding) for each feature type."""
        bucket_bits = self.training.bucket_bits
        gram_sizes = self.training.gram_sizes
        words = Texts.join(texts).words(NOT_WHITE_SPACE)
        prev_hashes = np.append(np.uint64(0), words.hashes)
        prev_hashes[words.bounds] = 0
        # Hash each bigram by the difference of its word hashes, so any repeated word, even one unseen in training, maps to one feature.
        bigram_hashes = ngram_hashes(words.hashes - prev_hashes[:-1] + GOLDEN_GAMMA, 1)
        features = [
            (top_bits(hashes, bucket_bits), words.bounds, 1.0)
            for hashes in (words.hashes, bigram_hashes)
        ]

        padding = "\n" * max(gram_sizes)
        padded_texts = [text.decode(errors="replace") + padding for text in texts]
        offsets = lengths_to_offsets([len(padded_text) for padded_text in padded_texts])
        code_points = np.frombuffer(
            "".join([padding, *padded_texts]).encode("utf-32-le"), "<u4"
        )
        gram_hashes = np.zeros(offsets[-1], np.uint32)
        for size in range(1, len(padding) + 1):
            gram_hashes = (
                gram_hashes + code_points[len(padding) + 1 - size :][: len(gram_hashes)]
            ) * _CHARACTER_MULTIPLIER
            if size in gram_sizes:
                features.append((gram_hashes >> 32 - bucket_bits, offsets, 1.0))
        return features


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    training: TrainingConfig = TrainingConfig(),
    bound: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Train on a bounded sample of ``labels.quality`` and score all documents with ``score_documents``.

    Null and conflicting labels are excluded from training. If only one class is present, all scores are biased
    toward it; with no labels, every score is 0.5. Null and empty texts are scored like any other, and texts
    are never truncated for scoring.
    """
    model = SubwordClassifier(training).fit(
        draw_labelled_sample(docs, labels, "quality", bound)
    )
    return score_documents(docs, model, threshold)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
