"""Estimate the accuracy of heuristic labellers from their agreement alone.

This is the model of Dawid and Skene (1979), with one latent class of good documents and several of
bad ones. Low-quality documents fall into unrelated categories, and a single bad class would fit the
largest category and classify the rest as good. Labeller errors are independent given the class, and
abstentions carry no information. Fitting only requires the count of each vote pattern.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, get, lit, zip_with

GOOD, ABSTAIN, BAD = 1, 0, -1
# At most 3 ** MAX_LABELLERS vote patterns are collected to the driver.
MAX_LABELLERS = 12
MAX_ITERATIONS = 500
TOLERANCE = 1e-7

# Pseudo-counts of correct and incorrect votes for each labeller. They determine which class is the
# good one, and prevent a small or entirely clean corpus from being split into two classes.
GOOD_CLASS_PRIOR = (99.0, 1.0)
BAD_CLASS_PRIOR = (0.6, 1.4)
PRIOR_GOOD_DOCUMENTS = 8.0
PRIOR_BAD_DOCUMENTS = 2.0
# Minimum relative gap between a labeller's pass rate on good documents and on any bad class.
# BAD votes that no other labeller confirms are therefore better explained as errors than as a
# separate class.
MIN_MARGIN = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Class priors and per-class labeller accuracies, excluding abstentions. Class 0 is good."""

    shares: np.ndarray
    accuracies: np.ndarray

    def likelihoods(self) -> np.ndarray:
        """Return the likelihoods of BAD, ABSTAIN and GOOD votes for each class and labeller."""
        good_vote_probs = np.vstack([self.accuracies[:1], 1 - self.accuracies[1:]])
        return np.stack(
            [1 - good_vote_probs, np.ones_like(good_vote_probs), good_vote_probs],
            axis=2,
        )

    def quality(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""

        def joint_probability(class_prior: float, table: np.ndarray) -> Column:
            rows = from_json(lit(json.dumps(table.tolist())), "array<array<double>>")
            factors = zip_with(rows, votes, lambda row, vote: get(row, vote - BAD))
            return aggregate(
                factors, lit(class_prior), lambda product, factor: product * factor
            )

        good_prob, *bad_probs = map(
            joint_probability, self.shares.tolist(), self.likelihoods()
        )
        return good_prob / sum(bad_probs, good_prob)


def fit_label_model(votes_df: DataFrame, num_labellers: int) -> LabelModel:
    """Fit the model by expectation-maximisation to the `votes` arrays of all rows."""
    if num_labellers > MAX_LABELLERS:
        raise ValueError(
            f"At most {MAX_LABELLERS} labellers are supported, got {num_labellers}"
        )
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in patterns], int).reshape(
        len(patterns), num_labellers
    )
    counts = np.array([count for _, count in patterns], float)
    is_good_vote = votes == GOOD
    is_bad_vote = votes == BAD
    prior_votes = np.array([GOOD_CLASS_PRIOR] + [BAD_CLASS_PRIOR] * num_labellers)
    prior_sizes = np.array(
        [PRIOR_GOOD_DOCUMENTS] + [PRIOR_BAD_DOCUMENTS / num_labellers] * num_labellers
    )

    # Initialise one bad class per labeller from the documents that it labels BAD.
    posterior = _normalize_weights(
        np.vstack([0.5 ** is_bad_vote.sum(axis=1), is_bad_vote.T])
    )
    for _ in range(MAX_ITERATIONS):
        soft_counts = posterior * counts
        correct_votes = (
            np.vstack([soft_counts[:1] @ is_good_vote, soft_counts[1:] @ is_bad_vote])
            + prior_votes[:, :1]
        )
        total_votes = soft_counts @ (is_good_vote | is_bad_vote) + prior_votes.sum(
            axis=1, keepdims=True
        )
        accuracies = correct_votes / total_votes
        accuracies[1:] = np.maximum(
            accuracies[1:], 1 - (1 - MIN_MARGIN) * accuracies[0]
        )
        model = LabelModel(
            _normalize_weights(soft_counts.sum(axis=1) + prior_sizes), accuracies
        )

        factors = (
            table[np.arange(num_labellers), votes - BAD]
            for table in model.likelihoods()
        )
        joint = (
            np.array([table.prod(axis=1) for table in factors]) * model.shares[:, None]
        )
        previous_posterior = posterior
        posterior = _normalize_weights(joint)
        if np.allclose(posterior, previous_posterior, rtol=0, atol=TOLERANCE):
            break
    return model


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
