"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct n-grams shared by two texts, up to a maximum length, and
divides by the geometric mean of their distinct n-gram counts. N-grams are taken over the UTF-8 bytes of the lowercased
text. The regression is restricted to the span of a few landmark texts (Nystroem approximation; Williams and Seeger
2001), with a one-vs-rest target per language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from peakcast.llm.batches import (
    split_batches_by_bytes,
    flatten_bytes,
    run_start_mask,
    text_slices,
)
from peakcast.llm.frames import hash_fraction, sum_arrays
from peakcast.scratch import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_MAX_NGRAM_LENGTH = 4
_PAD = 0xFF  # This byte never occurs in valid UTF-8.
_PRODUCT_COLUMNS = 8192
_LONG_LANDMARK = 8192


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as parallel arrays of text indices and n-grams padded to 32 bits."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    data, lengths = flatten_bytes(
        pc.binary_join_element_wise(lowercased, bytes([_PAD] * _MAX_NGRAM_LENGTH), b"")
    )
    longest_ngrams = np.ndarray(
        len(data) - _MAX_NGRAM_LENGTH + 1, ">u4", data, strides=1
    )
    keys = np.sort(
        np.repeat(np.arange(len(texts)) << 32, lengths)[: len(longest_ngrams)]
        | longest_ngrams
    )
    keys_by_length = []
    for unused_bits in range(0, 8 * _MAX_NGRAM_LENGTH, 8):
        keys = keys | ((1 << unused_bits) - 1)
        keys = keys[run_start_mask(keys)]
        keys_by_length.append(
            keys[((keys >> 24) & 0xFF != _PAD) & ((keys >> unused_bits) & 0xFF != _PAD)]
        )
    keys = np.concatenate(keys_by_length)
    return keys >> 32, keys.astype(np.uint32)


def _presence_product(
    texts: pa.Array, vocabulary: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by a matrix with one row per n-gram in ``vocabulary``."""
    text_indices, ngrams = _extract_ngrams(texts)
    norms = np.sqrt(np.maximum(np.bincount(text_indices, minlength=len(texts)), 1))
    ngram_indices = pc.index_in(ngrams, pa.array(vocabulary)).fill_null(-1).to_numpy()
    product = np.zeros((len(texts), matrix.shape[1]))
    for start in range(0, len(vocabulary), _PRODUCT_COLUMNS):
        chunk = matrix[start : start + _PRODUCT_COLUMNS].astype(np.float32)
        in_chunk = (ngram_indices >= start) & (ngram_indices < start + len(chunk))
        presence = np.zeros((len(texts), len(chunk)), np.float32)
        presence[text_indices[in_chunk], ngram_indices[in_chunk] - start] = 1
        product += presence @ chunk
    return product / norms[:, None]


class Landmarks:
    """N-gram vocabulary and presence matrix of the landmark texts."""

    def __init__(self, texts: pa.Array) -> None:
        text_indices, ngrams = _extract_ngrams(texts)
        self.grams, ngram_indices = np.unique(ngrams, return_inverse=True)
        self._presence = np.zeros((len(self.grams), len(texts)), bool)
        self._presence[ngram_indices, text_indices] = True
        self._norms = np.sqrt(np.maximum(self._presence.sum(axis=0), 1))

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return _presence_product(texts, self.grams, self._presence) / self._norms

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Return per-n-gram weights for computing ``kernel(texts) @ coefficients`` in a single matrix product."""
        return np.einsum(
            "gl,lc->gc", self._presence, coefficients / self._norms[:, None]
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier holding the sorted languages and the kernel expansion as a weight per n-gram and language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted ``lang`` and its regression ``score``, clipped to [0, 1]. Needs no shuffle.

        Ties resolve to the first language. Returns ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages.
        """

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            chunk_scores = (
                _presence_product(chunk, self.grams, self.weights)
                for chunk in text_slices(texts)
            )
            scores = np.vstack([np.empty((0, len(self.languages))), *chunk_scores])
            predictions = pa.array(self.languages).take(scores.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, pa.array(scores.max(axis=1).clip(0, 1))],
                ["lang", "score"],
            )

        unknown = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        return when(
            _has_letter(text), predict_language(make_valid_utf8(text))
        ).otherwise(unknown)


def fit_language_model(
    examples: DataFrame,
    max_per_language: int = 5000,
    num_landmarks: int = 512,
    ridge_penalty: float = 1e-5,
) -> LanguageModel:
    """Fit on ``text`` and ``lang``, using a hash-based sample of up to ``max_per_language`` distinct texts per language.

    Rows with a null language or no letters are ignored. ``num_landmarks`` is split evenly across languages, with at
    least one each. The normal equations are accumulated on executors. ``ridge_penalty`` is the penalty per example.
    """
    text = make_valid_utf8("text")
    valid_df = examples.filter(
        col("lang").isNotNull() & _has_letter(col("text"))
    ).select("lang", text.alias("text"))
    counts_df = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
    )
    counts = dict(counts_df.collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.empty(0, np.uint32), np.empty((0, 0), np.float32))
    with materialized(
        _sample_per_language(valid_df, counts, max_per_language)
    ) as sample_df:
        # Prefer short texts to keep the landmark n-gram vocabulary small.
        order_by = (octet_length("text") > _LONG_LANDMARK, xxhash64("text"))
        landmarks_df = _first_per_language(
            sample_df, max(num_landmarks // len(languages), 1), *order_by
        )
        texts = landmarks_df.toArrow().sort_by("text")["text"].combine_chunks()
        basis = Landmarks(texts)
        gram_matrix, rhs, num_examples = _normal_equations(
            sample_df, basis, len(texts), languages
        )
    # Whitening with the landmark kernel matrix reduces this to ordinary ridge regression and drops redundant landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(texts))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    system = (
        whitening.T @ gram_matrix @ whitening
        + ridge_penalty * num_examples * np.eye(whitening.shape[1])
    )
    coefficients = whitening @ np.linalg.solve(system, whitening.T @ rhs)
    return LanguageModel(languages, basis.grams, basis.gram_weights(coefficients))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(
    df: DataFrame, counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Take a stratified sample, prefiltering each language to slightly above its limit to reduce shuffling and ranking."""
    fractions = map_from_arrays(
        lit(list(counts)),
        lit([1.25 * max_per_language / max(n, 1) for n in counts.values()]),
    )
    sampled_df = df.filter(
        hash_fraction("lang", "text") < fractions[col("lang")]
    ).distinct()
    return _first_per_language(sampled_df, max_per_language, xxhash64("text"))


def _first_per_language(df: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    rank = row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit).drop("rank")


def _normal_equations(
    sample_df: DataFrame, basis: Landmarks, num_landmarks: int, languages: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return ``K.T @ K``, ``K.T @ Y`` and the example count, for example-landmark kernel ``K`` and one-hot targets ``Y``."""
    shape = (num_landmarks, num_landmarks + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in split_batches_by_bytes(batches):
            kernel = basis.kernel(batch["text"])
            targets = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
                :, None
            ] == np.arange(len(languages))
            sums += kernel.T @ np.hstack((kernel, targets))
        if sums.any():
            yield pa.record_batch({"sums": [sums.ravel()]})

    sums = sum_arrays(
        sample_df.mapInArrow(compute_partial_sums, "sums array<double>"),
        shape[0] * shape[1],
    ).reshape(shape)
    return sums[:, :num_landmarks], sums[:, num_landmarks:], sample_df.count()
