"""Train a PII span classifier from labeling function votes, without ground-truth labels.

The label model and the classifier see only a span's entity type, votes and traits. Spark counts the spans for
each combination, and both models are fitted to that table, whose size is bounded regardless of the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, concat, exp, lit, zip_with

from playlake.llm.pii.kinds import ENTITY_TYPES, LABELERS, TRAITS

# Prior accuracy of a labeling function, and the weight of that prior as a pseudocount of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20

# Votes identify the model only up to a label flip, so constrain every labeling function to beat chance.
_ACCURACY_RANGE = (0.55, 0.99)

_MAX_STEPS, _TOLERANCE = 500, 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a span's votes and traits. Both arrays have one row per entry in `ENTITY_TYPES`."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        weights = array(*(array(*map(lit, row)) for row in self.weights.tolist()))[
            span.kind
        ]
        terms = zip_with(
            concat(span.votes, span.traits, array(lit(1))), weights, lambda x, w: x * w
        )
        return 1 / (
            1 + exp(-aggregate(terms, lit(0.0), lambda total, term: total + term))
        )


def train_classifier(spans: DataFrame) -> SpanClassifier:
    """Estimate labeling function accuracies from all candidates, then fit the classifier to the soft labels."""
    pattern_counts = sorted(spans.groupBy("kind", "votes", "traits").count().collect())
    table = np.array(
        [
            [type_id, count, *votes, *traits, 1]
            for type_id, votes, traits, count in pattern_counts
        ],
        float,
    )
    table = table.reshape(-1, len(LABELERS) + len(TRAITS) + 3)
    reliabilities, weights = [], []
    for type_id in range(len(ENTITY_TYPES)):
        counts = table[table[:, 0] == type_id, 1]
        features = table[table[:, 0] == type_id, 2:]
        accuracy = estimate_reliabilities(features[:, : len(LABELERS)], counts)
        vote_weights = np.append(_log_odds(accuracy), np.zeros(len(TRAITS) + 1))
        reliabilities.append(accuracy)
        weights.append(
            _fit_logistic(
                features, _soft_labels(features, vote_weights), counts, vote_weights
            )
        )
    return SpanClassifier(np.array(reliabilities), np.array(weights))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy on non-abstaining votes with EM (after Dawid and Skene, 1979).

    `votes` has one row of 1, -1 and 0 values per pattern. Assumes that labeling function errors are independent.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        posterior = _sigmoid(votes @ _log_odds(accuracy))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        prev_accuracy = accuracy
        accuracy = np.clip(estimate, *_ACCURACY_RANGE)
        if np.abs(accuracy - prev_accuracy).max() < _TOLERANCE:
            break
    return accuracy


def _soft_labels(features: np.ndarray, vote_weights: np.ndarray) -> np.ndarray:
    """Return the label model's PII probability per pattern. Patterns with only abstentions get a low probability."""
    all_abstained = ~features[:, : len(LABELERS)].any(axis=1)
    return np.where(
        all_abstained, 1 - _PRIOR_ACCURACY, _sigmoid(features @ vote_weights)
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels, with L2 regularisation towards the `prior` weights.

    Steps use a fixed upper bound on the Hessian, so the iteration cannot diverge.
    """
    inv_hessian = np.linalg.inv(
        (features.T * counts) @ features / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(_MAX_STEPS):
        step = inv_hessian @ (
            features.T @ (counts * (labels - _sigmoid(features @ weights)))
            - (weights - prior)
        )
        weights = weights + step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
