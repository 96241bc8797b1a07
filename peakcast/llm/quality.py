"""Document quality scoring by regularised quadratic discriminant analysis (Friedman 1989) of full-text statistics."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from peakcast.llm.batches import (
    flatten_bytes,
    lengths_to_parent_indices,
    run_start_mask,
    split_words,
    text_slices,
)
from peakcast.llm.frames import sum_arrays

# Character classes for the ratio features. A non-ASCII character is counted as lowercase via its UTF-8 lead byte.
_CHARACTER_CLASSES = {
    "lower_case": ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "spaces": b" \t\r",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "marks": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
}
_WORD_RATIOS = ("distinct_words", "top_word", "repeated_pairs", "short_words")
_SIZE_STATISTICS = ("words", "word_length")
STATISTICS = (*_CHARACTER_CLASSES, *_WORD_RATIOS, *_SIZE_STATISTICS)

_SHORT_WORD = 3
_MIN_VARIANCE = 1e-4


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text.

    Ratios get an arcsine square root transform and sizes a log transform, to bring them closer to normally distributed.
    """
    words = split_words(texts)
    doc_indices = lengths_to_parent_indices(words.counts)
    vocab_size = max(len(words.vocabulary), 1)
    word_counts = np.maximum(words.counts, 1)

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / word_counts

    doc_word_keys = doc_indices * vocab_size + words.codes
    distinct_keys, term_counts = np.unique(doc_word_keys, return_counts=True)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, distinct_keys // vocab_size, term_counts - 1)
    bigrams = np.sort(
        (doc_word_keys[:-1] * vocab_size + words.codes[1:])[
            doc_indices[:-1] == doc_indices[1:]
        ]
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    ratios = (
        _character_ratios(texts),
        mean_per_word(distinct_keys // vocab_size),
        max_repeats / word_counts,
        mean_per_word(bigrams[~run_start_mask(bigrams)] // vocab_size**2),
        mean_per_word(doc_indices, word_lengths <= _SHORT_WORD),
    )
    sizes = (words.counts, mean_per_word(doc_indices, word_lengths))
    return np.hstack(
        (np.arcsin(np.sqrt(np.column_stack(ratios))), np.log1p(np.column_stack(sizes)))
    )


def _character_ratios(texts: pa.Array) -> np.ndarray:
    data, lengths = flatten_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, lengths) + data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    char_counts = byte_counts.sum(axis=1) - byte_counts[:, 0x80:0xC0].sum(axis=1)
    class_counts = np.column_stack(
        [
            byte_counts[:, list(class_bytes)].sum(axis=1)
            for class_bytes in _CHARACTER_CLASSES.values()
        ]
    )
    return class_counts / np.maximum(char_counts, 1)[:, None]


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional density. The Cholesky factor of its covariance is inverted once and reused across batches."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to an additive constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return np.log(np.diag(self.inverse_factor)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary document quality classifier.

    Holds the prior log odds of high quality and, if both classes occurred in training, the low- and high-quality
    class densities.
    """

    prior: float
    classes: tuple[Gaussian, Gaussian] | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of high quality for each row of ``text_statistics`` output."""
        log_odds = np.full(len(features), self.prior)
        if self.classes:
            low_quality, high_quality = self.classes
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str) -> Column:
        """Return the probability of high quality for a text column, without a shuffle. Null is scored as empty text."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = (
                self.probability(text_statistics(chunk)) for chunk in text_slices(texts)
            )
            return pa.array(np.concatenate([[], *scores]))

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.8,
    shrinkage: float = 0.05,
    max_labels: int = 200_000,
) -> QualityModel:
    """Fit a quality model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_labels`` labels are used, sampled by hash. Null labels and ids are ignored, duplicate labels count
    once, and a document with both labels counts in both classes. Each class covariance is shrunk towards the pooled
    covariance by ``pooling``, then towards a spherical covariance by ``shrinkage``. If either class is missing, every
    text scores the smoothed fraction of positive labels, which is 0.5 when there are no labels.
    """
    valid_labels = labels.filter(
        col("quality").isin(0, 1) & col("doc_id").isNotNull()
    ).select("doc_id", "quality")
    sample = (
        valid_labels.distinct().orderBy(xxhash64("doc_id"), "quality").limit(max_labels)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "quality")
    )
    dim = len(STATISTICS) + 1
    moments = sum_arrays(
        examples.mapInArrow(_class_moments, "sums array<double>"), 2 * dim * dim
    )
    return fit_discriminant(moments.reshape(2, dim, dim), pooling, shrinkage)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, preserving all columns."""
    return docs.filter(model.score("text") >= min_score)


def _class_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in filter(len, batches):
        features = np.insert(
            np.vstack([text_statistics(chunk) for chunk in text_slices(batch["text"])]),
            0,
            1,
            axis=1,
        )
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"sums": [moments.ravel()]})


def fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from per-class sums of ``x xᵀ``, where ``x`` is a text's feature vector with a leading 1."""
    counts = moments[:, 0, 0]
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior, None)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    # Scale the spherical target by each feature's overall variance so that shrinkage doesn't depend on feature units.
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        shrinkage_target = np.mean(np.diag(blended) / variances) * variances
        return (1 - shrinkage) * blended + np.diag(
            shrinkage * shrinkage_target + _MIN_VARIANCE
        )

    low_quality, high_quality = map(Gaussian.of, means, map(regularise, covariances))
    return QualityModel(prior, (low_quality, high_quality))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
