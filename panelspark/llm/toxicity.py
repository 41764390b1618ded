"""An obfuscation-resistant toxicity classifier that deobfuscates each text before scoring it.

Toxicity is concentrated in a few words, so averaging over all words would dilute the signal. The model instead
learns a lexicon: for each word and stem, the probability that it indicates a toxic document. A logistic
regression then scores each document from its weighted count of lexicon matches and its length.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from panelspark.llm.arrays import GOLDEN_GAMMA, mix64, split_by_weight, sums
from panelspark.llm.corpus import SLICE_BYTES, exclude_doc_ids
from panelspark.llm.deobfuscation import Deobfuscator
from panelspark.llm.texts import ALPHANUMERIC, Texts
from panelspark.llm.training import (
    TrainingSample,
    SampleLimits,
    draw_labelled_sample,
    score_documents,
)

_STEM_BYTES = (4, 5, 6, 7)
_CALIBRATION_FOLDS = 5

# Prior: one term in a few thousand is a toxicity marker, and 90% of a marker's occurrences are in toxic documents.
_PRIOR_LOG_ODDS = -8.0
_MARKER_PRECISION = 0.9
_MIN_WEIGHT = 0.5

_PREFILTER_SLOTS = 2**18
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of words and stems, each weighted by the probability that it indicates a toxic document."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls,
        terms: np.ndarray,
        clean_counts: np.ndarray,
        toxic_counts: np.ndarray,
        base_rate: float,
    ) -> "Lexicon":
        """Build from per-class term counts. ``base_rate`` is the share of a neutral term's uses in toxic documents."""
        toxic_log_ratio = np.log(_MARKER_PRECISION / base_rate)
        clean_log_ratio = np.log((1 - base_rate) / (1 - _MARKER_PRECISION))
        log_likelihood_ratio = (
            toxic_counts * toxic_log_ratio - clean_counts * clean_log_ratio
        )
        weights = _sigmoid(_PRIOR_LOG_ODDS + log_likelihood_ratio)
        return cls(terms[weights >= _MIN_WEIGHT], weights[weights >= _MIN_WEIGHT])

    def measure(self, texts: list[bytes]) -> np.ndarray:
        """Compute the logistic regression features for each text. Each word takes the maximum weight of its terms."""
        terms, offsets = _terms(texts)
        prefilter = np.zeros(_PREFILTER_SLOTS, bool)
        prefilter[self.terms % _PREFILTER_SLOTS] = True
        term_types, word_indices = np.nonzero(
            prefilter.take(terms.view(np.int64) & _PREFILTER_SLOTS - 1)
        )
        lexicon_indices, is_match = _lookup_sorted(
            self.terms, terms[term_types, word_indices]
        )
        weights = np.zeros(offsets[-1])
        np.maximum.at(weights, word_indices[is_match], self.weights[lexicon_indices])
        hits = sums(weights, offsets)
        word_counts = np.diff(offsets)
        return np.stack(
            [
                np.ones(len(hits)),
                np.log1p(hits),
                np.log1p(100 * hits / (word_counts + 100)),
            ],
            axis=1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator, a lexicon, and the logistic regression coefficients for the lexicon's features."""

    decoder: Deobfuscator
    lexicon: Lexicon
    coefficients: np.ndarray

    @classmethod
    def fit(cls, decoder: Deobfuscator, sample: TrainingSample) -> "ToxicityModel":
        """Train on deobfuscated texts. The coefficients are fitted on out-of-fold lexicon features."""
        texts = [
            text
            for batch in _batch_texts(sample.texts)
            for text in decoder.restore(batch)
        ]
        labels = sample.labels
        toxic_terms = [
            _extract_terms(text)
            for text, label in zip(texts, labels, strict=True)
            if label
        ]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *toxic_terms]))
        counts = np.zeros((_CALIBRATION_FOLDS, 2, len(terms)), np.int64)
        class_totals = np.ones(2)
        for i, (text, label) in enumerate(zip(texts, labels, strict=True)):
            doc_terms = _extract_terms(text)
            np.add.at(
                counts[i % _CALIBRATION_FOLDS, label],
                _lookup_sorted(terms, doc_terms)[0],
                1,
            )
            class_totals[label] += len(doc_terms)
        term_totals = counts.sum(axis=0)
        base_rate = min(class_totals[1] / class_totals.sum(), _MARKER_PRECISION)

        features = np.zeros((len(texts), 3))
        for fold in range(min(_CALIBRATION_FOLDS, len(texts))):
            lexicon = Lexicon.from_counts(
                terms, *(term_totals - counts[fold]), base_rate
            )
            held_out = slice(fold, None, _CALIBRATION_FOLDS)
            features[held_out] = np.concatenate(
                [lexicon.measure(batch) for batch in _batch_texts(texts[held_out])]
            )
        return cls(
            decoder,
            Lexicon.from_counts(terms, *term_totals, base_rate),
            _fit_logistic_regression(features, labels),
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            (self.lexicon.measure(self.decoder.restore(texts)) * self.coefficients).sum(
                axis=1
            )
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    bound: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Train on a bounded sample of ``labels.toxic`` and score all documents with ``score_documents``.

    The language model is built from all documents and uses no labels. Null and conflicting labels are
    excluded from training. Null and empty texts score the same as any text with no toxic words, and texts are
    deobfuscated and scored without truncation. If there are no toxic examples, every score is below 0.5.
    """
    model = ToxicityModel.fit(
        Deobfuscator.from_corpus(docs),
        draw_labelled_sample(docs, labels, "toxic", bound),
    )
    return score_documents(docs, model, threshold)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep the documents that ``score_toxicity`` scores below the threshold, preserving all columns."""
    return exclude_doc_ids(
        docs, score_toxicity(docs, labels, threshold).filter("predicted = 1")
    )


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word and stem hashes, with one column per word, and the per-text word offsets."""
    joined = Texts.join([text.decode().lower().encode() for text in texts])
    words = joined.words(ALPHANUMERIC)
    prefixes = joined.heads(words.starts, words.lengths)
    stems = (
        mix64((prefixes << 64 - 8 * size) + GOLDEN_GAMMA + np.uint64(size))
        for size in _STEM_BYTES
    )
    return np.stack([words.hashes, *stems]), words.bounds


def _extract_terms(text: bytes) -> np.ndarray:
    """Return the terms of a text's distinct words. A shared stem appears once per distinct word that has it."""
    terms, _ = _terms([text])
    return terms[:, np.unique(terms[0], return_index=True)[1]].ravel()


def _batch_texts(texts: list[bytes]) -> list[list[bytes]]:
    return [
        texts[chunk]
        for chunk in split_by_weight([len(text) for text in texts], SLICE_BYTES)
    ]


def _lookup_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted table. Return the table indices of the matches and a match mask over ``values``."""
    indices = np.searchsorted(table, values)
    is_match = indices < len(table)
    is_match[is_match] = table[indices[is_match]] == values[is_match]
    return indices[is_match], is_match


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression with Newton's method. An empty text is always added as a negative example."""
    features = np.vstack([features, np.eye(1, features.shape[1])])
    labels = np.append(labels, 0)
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + _RIDGE_PENALTY * coefficients
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
