"""A text quality classifier using regularised quadratic discriminant analysis on document-level features.

High-quality prose is fairly homogeneous while low-quality text varies widely, so each class has its own
covariance matrix. Both are shrunk as in Friedman (1989), "Regularized discriminant analysis".
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tickertalk.llm.arrays import (
    list_array,
    unpack_list_array,
    mix64,
    offsets_to_range_ids,
    range_sums,
    run_offsets,
    run_starts,
)
from tickertalk.llm.tables import checkpoint_to_storage
from tickertalk.llm.text import TokenizedTexts, slice_texts, split_words, to_byte_buffer

# Features measured as a fraction of a text's words, each with a prior that is typical of prose.
_PRIOR_RATIOS = {
    "short_words": 0.35,
    "shouted_words": 0,
    "words_without_letters": 0,
    "words_with_symbols": 0,
    "words_ending_clauses": 0.15,
    "stuttered_words": 0,
    "repeats_of_top_word": 0.05,
    "repeated_words": 0.2,
    "repeated_phrases": 0,
}
FEATURE_NAMES = ("log_words", "log_word_length", *_PRIOR_RATIOS)

# Clause-ending punctuation, and other punctuation that is normal in prose.
_CLAUSE_END_PUNCTUATION = b".,;:?!"
_PROSE_PUNCTUATION = b"'\"()-"
# Pseudocount for smoothing ratios towards their priors, which reduces noise for very short texts.
_PRIOR_WORDS = 30


def extract_features(text: Column | str) -> Column:
    """Compute the feature array of a whole text, in `FEATURE_NAMES` order. Every value is finite.

    Null is treated as empty text, which gets the prior value of every feature.
    """

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        matrix = np.vstack(
            [
                _measure(split_words(chunk, fold_case=False))
                for chunk in slice_texts(texts)
            ]
        )
        return list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURE_NAMES)
        )

    return compute_features(text)


def _measure(words: TokenizedTexts) -> np.ndarray:
    """Build the feature matrix, taking logs of sizes and arcsine square roots of ratios to approximate normality."""
    word_counts = np.diff(words.offsets)
    lengths, *flag_counts = (
        range_sums(feature[words.codes], words.offsets)
        for feature in _compute_word_features(words)
    )
    priors = np.array(list(_PRIOR_RATIOS.values()))[:, None]
    ratios = (
        np.array([*flag_counts, *_count_repetitions(words)]) + priors * _PRIOR_WORDS
    ) / (word_counts + _PRIOR_WORDS)
    mean_length = (lengths + 5 * _PRIOR_WORDS) / (word_counts + _PRIOR_WORDS)
    return np.column_stack(
        [
            np.log(word_counts + _PRIOR_WORDS),
            np.log(mean_length),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )


def _compute_word_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the length of each vocabulary entry, followed by the flags used for the ratio features."""
    data, offsets = to_byte_buffer(words.vocabulary)
    is_letter = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
    is_clause_end = np.isin(np.arange(256), list(_CLAUSE_END_PUNCTUATION))
    is_symbol = ~(
        is_letter
        | is_clause_end
        | np.isin(np.arange(256), list(_PROSE_PUNCTUATION + b"0123456789"))
    )
    lengths = pc.utf8_length(words.spellings()).to_numpy()
    letter_counts = range_sums(is_letter[data], offsets)
    return [
        lengths,
        (letter_counts > 0) & (lengths <= 3),
        pc.ascii_is_upper(words.spellings()).to_numpy(zero_copy_only=False)
        & (letter_counts > 1),
        letter_counts == 0,
        range_sums(is_symbol[data], offsets) > 0,
        is_clause_end[data[offsets[1:] - 1]],
    ]


def _count_repetitions(words: TokenizedTexts) -> list[np.ndarray]:
    """Count each text's repeats of the previous word, the most frequent word, any word, and any trigram."""
    n_texts = len(words.offsets) - 1
    text_ids = offsets_to_range_ids(words.offsets)
    codes = words.codes.astype(np.int64)
    consecutive_repeats = np.bincount(
        text_ids[~run_starts(text_ids, codes)], minlength=n_texts
    )

    word_keys = np.sort(text_ids << 32 | codes)
    runs = run_offsets(run_starts(word_keys))
    run_text_ids = word_keys[runs[:-1]] >> 32
    repeats = np.diff(runs) - 1
    top_word_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_repeats, run_text_ids, repeats)

    trigram_hashes = mix64(mix64(codes[:-2] << 32 | codes[1:-1]) + codes[2:]) & (
        2**40 - 1
    )
    trigram_keys = np.sort(
        (text_ids[2:] << 40 | trigram_hashes)[text_ids[2:] == text_ids[:-2]]
    )
    trigram_repeats = np.bincount(
        trigram_keys[~run_starts(trigram_keys)] >> 40, minlength=n_texts
    )
    return [
        consecutive_repeats,
        top_word_repeats,
        np.bincount(run_text_ids, repeats, n_texts),
        trigram_repeats,
    ]


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: log prior, mean, and precomputed Cholesky factor of the covariance."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        mahalanobis = (
            np.linalg.solve(self.cholesky, (features - self.mean).T) ** 2
        ).sum(axis=0)
        return self.log_prior - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class DiscriminantModel:
    """A fitted classifier, with a few hundred parameters regardless of training set size."""

    bad: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, features_col: Column | str) -> Column:
        """Return the probability (0 to 1) that a text is high quality, given its `extract_features` column."""

        @arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    unpack_list_array(features)[0].reshape(-1, len(FEATURE_NAMES))
                )
            )

        return predict_probability(features_col)


def fit_classifier(
    features: DataFrame, labels: DataFrame, pooling: float = 0.5, sphering: float = 0.1
) -> DiscriminantModel:
    """Fit the classifier on all rows (`doc_id`, `statistics`) that have a `quality` of 0 or 1 in `labels`.

    Each covariance is shrunk by the fraction `pooling` towards the pooled covariance, and then by
    `sphering` towards a spherical one in standardised units. Only sums of products are collected to the
    driver. Null ids and null or other labels are ignored, and duplicate labels count once. A class with
    no examples uses the other's distribution, so every score is then the smoothed fraction of positive
    examples, or 0.5 if both classes are empty.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "int(quality) AS quality")
        .distinct()
    )
    examples = features.select("doc_id", "statistics").join(valid_labels, "doc_id")
    partial_moments = examples.mapInArrow(
        _compute_moments, "quality int, place int, total double"
    )
    size = len(FEATURE_NAMES) + 1
    moments = np.zeros((2, size * size))
    for label, flat_index, total in (
        partial_moments.groupBy("quality", "place").sum("total").collect()
    ):
        moments[label, flat_index] = total
    return fit_from_moments(moments.reshape(2, size, size), pooling, sphering)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix per batch and class, with a constant 1 prepended to the features."""
    for batch in batches:
        design_matrix = np.insert(
            unpack_list_array(batch["statistics"])[0].reshape(-1, len(FEATURE_NAMES)),
            0,
            1,
            axis=1,
        )
        for label in (0, 1):
            class_rows = design_matrix[batch["quality"].to_numpy() == label]
            totals = (class_rows.T @ class_rows).ravel()
            flat_indices = np.arange(len(totals), dtype=np.int32)
            yield pa.record_batch(
                {
                    "quality": np.full_like(flat_indices, label),
                    "place": flat_indices,
                    "total": totals,
                }
            )


def fit_from_moments(
    moments: np.ndarray, pooling: float, sphering: float
) -> DiscriminantModel:
    """Fit the classifier from each class's Gram matrix, computed with a constant 1 prepended to the features."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    moments = np.where(counts[:, None, None] > 0, moments, moments.sum(axis=0))
    moments = moments / np.maximum(moments[:, :1, :1], 1)
    means = moments[:, 0, 1:]
    covariances = (
        moments[:, 1:, 1:]
        - means[:, :, None] * means[:, None, :]
        + 1e-6 * np.eye(means.shape[1])
    )
    pooled = np.tensordot(priors, covariances, 1)

    def shrink(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        spherical = np.diag(np.diag(pooled)) * np.mean(
            np.diag(blended) / np.diag(pooled)
        )
        return (1 - sphering) * blended + sphering * spherical

    class_params = zip(np.log(priors), means, covariances, strict=True)
    return DiscriminantModel(
        *(
            Gaussian(log_prior, mean, np.linalg.cholesky(shrink(cov)))
            for log_prior, mean, cov in class_params
        )
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float
) -> DataFrame:
    """Keep documents (`doc_id`, `text`) that score at least `threshold`, preserving all columns.

    The classifier is trained on these same documents. Each row is scored on its text alone, so duplicate
    rows and rows with a null id are filtered like any other. Features are recomputed for scoring to
    avoid shuffling the texts.
    """
    # Checkpoint to separate feature extraction from aggregation, so that no task needs two Python workers.
    model = fit_classifier(
        checkpoint_to_storage(
            docs.select("doc_id", extract_features("text").alias("statistics")),
            "statistics",
        ),
        labels,
    )
    return docs.filter(model.score(extract_features("text")) >= threshold)
