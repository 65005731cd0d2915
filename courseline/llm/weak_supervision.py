"""Train a classifier from the votes of noisy labelers, without ground-truth labels."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.llm.linear import fit_logistic, sigmoid

# Prior on each labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.9
PRIOR_VOTES = 20
# Probability that a candidate is positive when all labelers abstain.
ABSTAIN_POSITIVE_RATE = 0.02


class WeakClassifier(NamedTuple):
    """Logistic regression model over a candidate's votes and binary features (traits)."""

    reliabilities: list[float]
    bias: float
    any_vote_weight: float
    vote_weights: list[float]
    trait_weights: list[float]

    def probability(self, votes: Column, traits: Column) -> Column:
        """Return the positive-class probability as a native Spark expression."""
        vote_weights = F.lit(self.vote_weights)
        trait_weights = F.lit(self.trait_weights)
        terms = F.concat(
            F.transform(votes, lambda vote, index: vote * vote_weights[index]),
            F.transform(traits, lambda trait: trait_weights[trait]),
        )
        has_vote = F.exists(votes, lambda vote: vote != 0).cast("double")
        base_logit = self.bias + self.any_vote_weight * has_vote
        return 1 / (
            1 + F.exp(-F.aggregate(terms, base_logit, lambda acc, term: acc + term))
        )


def train_on_votes(
    candidates: DataFrame, num_labelers: int, num_traits: int
) -> WeakClassifier:
    """Fit a classifier on all candidates' `votes` (1, -1 or 0) and `traits` (feature indices).

    Spark aggregates the candidates to one count per combination of votes and traits. The result is
    small regardless of corpus size, and is sufficient for expectation-maximisation and training.
    The classifier is initialised from the label model and learns trait weights from its soft labels.
    """
    rows = sorted(candidates.groupBy("votes", "traits").count().collect())
    votes = np.array([row["votes"] for row in rows], float).reshape(-1, num_labelers)
    counts = np.array([row["count"] for row in rows], float)
    has_trait = np.zeros((len(rows), num_traits))
    for index, row in enumerate(rows):
        has_trait[index, row["traits"]] = 1

    reliabilities = estimate_reliabilities(votes, counts)
    features = np.column_stack(
        [np.ones(len(rows)), votes.any(axis=1), votes, has_trait]
    )
    abstain_logit = _log_odds(ABSTAIN_POSITIVE_RATE)
    label_model = np.r_[
        abstain_logit, -abstain_logit, _log_odds(reliabilities), np.zeros(num_traits)
    ]
    bias, any_vote_weight, *weights = fit_logistic(
        features, sigmoid(features @ label_model), counts, label_model
    ).tolist()
    return WeakClassifier(
        reliabilities.tolist(),
        bias,
        any_vote_weight,
        weights[:num_labelers],
        weights[num_labelers:],
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Row i of `votes` occurs `counts[i]` times. Labeler errors are assumed independent, and each vote
    is weighted by its labeler's log odds. A single vote cannot be contradicted, so only rows with
    at least two votes are used.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(500):
        posterior = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        updated = (correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
