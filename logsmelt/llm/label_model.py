"""Estimate the accuracy of noisy labeling rules from their agreement alone (Dawid and Skene, 1979).

Each rule votes good, votes bad or abstains. Rules are assumed conditionally independent given a document's true class,
with separate accuracies on good and bad documents; abstentions carry no information. The model cannot distinguish
documents with identical votes, so Spark counts the vote patterns once over the corpus and expectation-maximization
(EM) iterates on those counts. The number of patterns is bounded by the number of rules, not by the corpus size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Limits the number of vote patterns to 3 ** MAX_RULES.
MAX_RULES = 12

# Priors and their weight as a document pseudo-count. They also identify which latent class is "good".
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_DOCS = 4.0
_MAX_STEPS, _TOLERANCE = 200, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self, rule: int, vote: int) -> float:
        """Return a vote's contribution to the log odds of a good document; 0 if the rule is no better than chance."""
        acc_good = self.accuracy_on_good[rule]
        acc_bad = self.accuracy_on_bad[rule]
        if vote == ABSTAIN or acc_good + acc_bad <= 1:
            return 0.0
        return math.log(
            acc_good / (1 - acc_bad) if vote == GOOD else (1 - acc_good) / acc_bad
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(_logit(self.good_share))
        for rule in range(len(self.accuracy_on_good)):
            log_odds += lit(
                [self.evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )[votes[rule] - BAD]
        return 1 / (1 + exp(-log_odds))

    def posterior_of(self, votes: Sequence[int]) -> float:
        log_odds = _logit(self.good_share) + sum(
            self.evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Column, n_rules: int) -> LabelModel:
    """Fit the model to `votes`, an array with one vote per rule, over all rows of `df`. No labels are required."""
    if n_rules > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote, not {n_rules}")
    pattern_counts = sorted(df.groupBy(votes).count().collect())
    patterns = [pattern for pattern, _ in pattern_counts]
    counts = [count for _, count in pattern_counts]
    # Most rules detect one kind of defect and vote good on all others, so majority vote is a poor initialization.
    posteriors = [0.5 ** (2 * pattern.count(BAD)) for pattern in patterns]
    for _ in range(_MAX_STEPS):
        model = _estimate_parameters(patterns, counts, posteriors, n_rules)
        posteriors, prev_posteriors = [
            model.posterior_of(pattern) for pattern in patterns
        ], posteriors
        if all(
            abs(new - old) < _TOLERANCE for new, old in zip(posteriors, prev_posteriors)
        ):
            break
    return model


def _estimate_parameters(
    patterns: list[list[int]], counts: list[int], posteriors: list[float], n_rules: int
) -> LabelModel:
    good_counts = [count * posterior for count, posterior in zip(counts, posteriors)]
    bad_counts = [count - good_count for count, good_count in zip(counts, good_counts)]

    def estimate_accuracy(rule: int, weights: list[float], label: int) -> float:
        votes = [
            (pattern[rule], weight)
            for pattern, weight in zip(patterns, weights)
            if pattern[rule] != ABSTAIN
        ]
        n_correct = sum(weight for vote, weight in votes if vote == label)
        return (n_correct + _PRIOR_ACCURACY * _PRIOR_DOCS) / (
            sum(weight for _, weight in votes) + _PRIOR_DOCS
        )

    return LabelModel(
        (sum(good_counts) + _PRIOR_GOOD_SHARE * _PRIOR_DOCS)
        / (sum(counts) + _PRIOR_DOCS),
        tuple(estimate_accuracy(rule, good_counts, GOOD) for rule in range(n_rules)),
        tuple(estimate_accuracy(rule, bad_counts, BAD) for rule in range(n_rules)),
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
