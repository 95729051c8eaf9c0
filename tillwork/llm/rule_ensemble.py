"""Sparse rule ensembles (Friedman and Popescu, Annals of Applied Statistics 2008).

Shallow boosted trees generate candidate rules, one for the path to each node. A lasso logistic regression selects
a sparse subset. The model is a readable list of conditions that compiles to a single Spark expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.1
_MIN_LEAF_SAMPLES = 2
_LASSO_STEPS = 800


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Compute the positive-class probability from a feature struct, using only built-in Spark functions."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 ``labels``. Rows are weighted by ``sample_weights``, which must sum to 1.

    With fewer than two classes, return an intercept-only model that predicts the smoothed positive rate.
    """
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), {}
        )
    # Deduplicate rules that split the rows identically, keeping the shortest.
    rules_by_split: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_boosted_rules(features, labels, n_trees, max_depth), key=len
    ):
        matches = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    design_matrix = (
        np.array([_evaluate_rule(rule, features) for rule in rules], bool)
        .reshape(-1, len(labels))
        .T
    )
    penalties = penalty * np.sqrt([len(rule) for rule in rules])
    intercept, weights = fit_lasso_logistic(
        design_matrix, labels, sample_weights, penalties
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def fit_lasso_logistic(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the log loss plus ``penalties @ abs(weights)``, using FISTA."""
    # Merge rows with the same rule matches and label, summing their sample weights.
    patterns = np.packbits(np.column_stack([design_matrix, labels > 0]), axis=1)
    _, unique_indices, pattern_ids = np.unique(
        patterns, axis=0, return_index=True, return_inverse=True
    )
    sample_weights = np.bincount(pattern_ids.ravel(), sample_weights)
    labels = labels[unique_indices]
    means = sample_weights @ design_matrix[unique_indices]
    predictors = np.column_stack(
        [np.ones(len(unique_indices)), design_matrix[unique_indices] - means]
    )
    step_size = 4 / np.linalg.eigvalsh(predictors.T * sample_weights @ predictors)[-1]
    shrinkage = step_size * np.append(0, penalties)
    weights = lookahead = np.zeros(predictors.shape[1])
    for iteration in range(_LASSO_STEPS):
        updated = (
            lookahead
            - step_size
            * (sample_weights * (sigmoid(predictors @ lookahead) - labels))
            @ predictors
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _evaluate_rule(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum ``terms`` in an expression tree of logarithmic depth, so that Spark can plan any number of them."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _generate_boosted_rules(
    features: Features, labels: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Yield rules from boosted trees, each fitted to the residuals on a random subsample of rows and features."""
    rng = np.random.default_rng(0)
    residuals = labels - labels.mean()
    for _ in range(n_trees):
        sampled_features = rng.permutation(sorted(features))[
            : (len(features) + 1) // 2
        ].tolist()
        sample_mask = rng.random(len(labels)) < 0.7
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            sampled_rows, split_features = rows[sample_mask[rows]], (
                sampled_features if len(path) < max_depth else []
            )
            splits = [
                (
                    *_find_best_split(
                        features[name][sampled_rows], residuals[sampled_rows]
                    ),
                    name,
                )
                for name in split_features
            ]
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain < 1e-9:
                residuals[rows] -= _LEARNING_RATE * residuals[rows].mean()
                continue
            for above in (False, True):
                rule = tuple(sorted([*path, Condition(name, above, threshold)]))
                nodes.append((rule, rows[(features[name][rows] > threshold) == above]))
                yield rule


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    if len(values) < 2 * _MIN_LEAF_SAMPLES:
        return 0.0, 0.0
    order = np.argsort(values)
    values, n_left = values[order], np.arange(1, len(values))
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * len(values)
        / (n_left * n_left[::-1])
    )
    gains[
        (values[1:] == values[:-1])
        | (np.minimum(n_left, n_left[::-1]) < _MIN_LEAF_SAMPLES)
    ] = 0
    best_index = gains.argmax()
    return float(gains[best_index]), float(values[best_index : best_index + 2].mean())
