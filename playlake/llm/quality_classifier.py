"""Document quality scoring with regularised quadratic discriminant analysis (after Friedman, 1989)."""

import operator
import string
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from playlake.llm.batches import Batches
from playlake.llm.frames import materialize_step, text_bytes

# Byte classes whose relative frequencies are used as features.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".?",
    "commas": ",;:",
    "exclamations": "!",
    "symbols": "#$%&*<>\\^`{|}~",
    "line_feeds": "\n",
}

STATISTICS = (
    "words",
    "shortness",
    "word_length",
    "variety",
    "stutter",
    "repeated_lines",
    *BYTE_CLASSES,
)

# Standard deviation floor, so that a feature that was constant in training cannot dominate the score.
_MIN_STDDEV = 0.01


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> DataFrame:
    """Train on all labelled documents, then return `doc_id` and a `score` from 0 to 1 for each input row.

    `labels` has `doc_id` and `label` (1 for good, 0 for bad); other labels, nulls and unknown ids are ignored.
    The score is the probability of label 1 given only the text. Texts are read once and never shuffled.

    Null texts are scored as empty, and long texts are not truncated. Rows with a null id are scored but excluded
    from training. Rows and labels are deduplicated for training. If either class has no examples, every score is
    the smoothed fraction of good examples, or 0.5 if there are no examples at all.
    """
    features = materialize_step(
        docs.select("doc_id", text_statistics(text_bytes()).alias("statistics"))
    )
    examples = features.join(
        labels.select("doc_id", "label").distinct(), "doc_id"
    ).distinct()
    model = Discriminant.fit(examples, pooling, shrinkage)
    return features.select("doc_id", model.score(col("statistics")).alias("score"))


def text_statistics(text: Column) -> Column:
    """Compute the `STATISTICS` array from UTF-8 bytes, using log counts and sqrt ratios to stabilise variance."""

    @arrow_udf("array<double>")
    def measure_texts(texts: pa.Array) -> pa.Array:
        features = compute_batch_statistics(texts)
        return pa.FixedSizeListArray.from_arrays(
            features.ravel(), len(STATISTICS)
        ).cast(pa.list_(pa.float64()))

    return measure_texts(text)


def compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of `STATISTICS` per binary value."""
    class_masks = np.array(
        [
            [chr(byte) in chars for chars in BYTE_CLASSES.values()]
            for byte in range(256)
        ],
        float,
    )
    counts = np.array([_counts(text.as_py(), class_masks) for text in texts]).reshape(
        len(texts), -1
    )
    n_bytes, n_words, n_distinct_words, n_word_repeats, n_lines, n_duplicate_lines = (
        counts[:, :6].T
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            1 / np.sqrt(n_words + 1),
            np.log((n_bytes + 1) / (n_words + 1)),
            np.log((n_distinct_words + 1) / (n_words + 1)),
            np.sqrt(n_word_repeats / (n_words + 1)),
            np.sqrt(n_duplicate_lines / (n_lines + 1)),
            np.sqrt(counts[:, 6:] / (n_bytes[:, None] + 1)),
        ]
    )


def _counts(text: bytes, class_masks: np.ndarray) -> list[float]:
    words = text.split()
    lines = list(filter(None, text.split(b"\n")))
    n_repeats = sum(map(operator.eq, words, islice(words, 1, None)))
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ class_masks
    )
    return [
        len(text),
        len(words),
        len(set(words)),
        n_repeats,
        len(lines),
        len(lines) - len(set(lines)),
        *class_counts,
    ]


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. Stores the covariance's inverse Cholesky factor so scoring needs no inversion."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian from its mean, covariance and class prior."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.whitener.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """A QDA classifier that models bad and good documents as Gaussians with separate covariances."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float, shrinkage: float
    ) -> "Discriminant":
        """Fit on all rows of `statistics` and `label`. Only the per-class moments are collected to the driver.

        Each covariance is shrunk towards the pooled covariance by `pooling`, then towards the pooled diagonal by
        `shrinkage`.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
            )
        moments = _compute_class_moments(examples)
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(
                    Gaussian.of(
                        np.zeros(len(STATISTICS)), np.eye(len(STATISTICS)), prior
                    )
                    for prior in priors
                )
            )
        means = moments[:, 0, 1:] / counts[:, None]
        class_covs = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(class_covs, axis=0, weights=counts)
        diagonal = np.diag(np.maximum(pooled_cov.diagonal(), _MIN_STDDEV**2))
        covariances = (1 - shrinkage) * (
            (1 - pooling) * class_covs + pooling * pooled_cov
        ) + shrinkage * diagonal
        return cls(*map(Gaussian.of, means, covariances, priors))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, statistics: Column) -> Column:
        """Apply `probabilities` to a column produced by `text_statistics`."""

        @arrow_udf("double")
        def predict_proba(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    rows.flatten().to_numpy().reshape(-1, len(STATISTICS))
                )
            )

        return predict_proba(statistics)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of `(1, *statistics)` per label, giving the count, sums and sums of cross-products."""
    dim = len(STATISTICS) + 1

    def sum_batches(batches: Batches) -> Batches:
        sums = np.zeros((2, dim, dim))
        for batch in batches:
            features = np.insert(
                batch["statistics"].flatten().to_numpy().reshape(-1, dim - 1),
                0,
                1,
                axis=1,
            )
            for label, total in enumerate(sums):
                class_features = features[batch["label"].to_numpy() == label]
                total += class_features.T @ class_features
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["cell", "value"])

    labelled = examples.filter(col("label").isin(0, 1)).select(
        "statistics", col("label").cast("int")
    )
    cells = (
        labelled.mapInArrow(sum_batches, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    )
    moments = np.zeros((2, dim, dim))
    for cell, value in cells:
        moments.flat[cell] = value
    return moments
