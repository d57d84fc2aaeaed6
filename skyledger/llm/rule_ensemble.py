"""A sparse rule ensemble, after Friedman and Popescu, "Predictive Learning via Rule Ensembles".

Gradient-boosted trees generate candidate rules, one for the path to each node. Lasso logistic
regression selects a sparse subset, which is evaluated as a native Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from skyledger.llm.training import sigmoid

_MAX_THRESHOLDS = 255
_MIN_LEAF_ROWS = 2
_SHRINKAGE = 0.2


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of NumPy arrays or on a struct column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            terms.append(when(_evaluate_rule(rule, features), weight).otherwise(0.0))
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit to 0/1 `labels`. If either class is missing, the model is just a smoothed base rate."""
    base_log_odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(base_log_odds, {})
    candidate_rules = _tree_paths(
        features, labels, base_log_odds, n_trees, max_depth, np.random.default_rng(seed)
    )

    # Deduplicate rules that split the rows identically, keeping the shortest.
    rules_by_split = {}
    for rule in sorted(candidate_rules, key=len):
        mask = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_split.values())
    if not rules:
        return RuleEnsemble(base_log_odds, {})

    design_matrix = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    intercept, weights = lasso_logistic(design_matrix, labels, penalty)
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float, n_steps: int = 2000
) -> tuple[float, np.ndarray]:
    """Minimise mean log loss + `penalty` * sum of |weights| by accelerated proximal descent."""
    _, unique_indices, inverse = np.unique(
        np.packbits(design_matrix, axis=1), True, True, axis=0
    )
    row_shares = np.bincount(inverse) / len(labels)
    positive_shares = np.bincount(inverse, labels) / len(labels)
    means = design_matrix.mean(axis=0)
    rows = np.column_stack(
        [np.ones(len(unique_indices)), design_matrix[unique_indices] - means]
    )
    step_size = 4 / np.linalg.eigvalsh(rows.T @ (rows * row_shares[:, None]))[-1]
    soft_thresholds = np.r_[0, np.full(len(means), step_size * penalty)]

    weights = lookahead = np.zeros(rows.shape[1])
    for step in range(n_steps):
        new_weights = lookahead - step_size * (
            (row_shares * sigmoid(rows @ lookahead) - positive_shares) @ rows
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - soft_thresholds, 0
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return float(weights[0] - weights[1:] @ means), weights[1:]


def _tree_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    base_log_odds: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit boosted trees, each on a random half of the features, and yield each node's path."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), base_log_odds)
    for _ in range(n_trees):
        probabilities = sigmoid(log_odds)
        residual = labels - probabilities
        hessian = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(list(bins))[: (len(bins) + 1) // 2].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            node_bins = (
                {name: bins[name][rows] for name in sampled_features}
                if len(path) < max_depth
                else {}
            )
            if split := _best_split(node_bins, residual[rows], hessian[rows]):
                name, split_bin = split
                for above in (False, True):
                    child_path = (
                        *path,
                        Condition(name, above, float(thresholds[name][split_bin])),
                    )
                    nodes.append(
                        (child_path, rows[(node_bins[name] > split_bin) == above])
                    )
                    yield child_path
            else:
                log_odds[rows] += (
                    _SHRINKAGE * residual[rows].sum() / (hessian[rows].sum() + 1)
                )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantiles, plus evenly spaced thresholds to cover the gaps between clusters."""
    fractions = np.linspace(0, 1, _MAX_THRESHOLDS + 2)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + np.ptp(values) * fractions
    )


def _best_split(
    bins: dict[str, np.ndarray], residual: np.ndarray, hessian: np.ndarray
) -> tuple[str, int] | None:
    """Return the feature and bin with the highest Newton gain, taking the middle of tied bins."""
    best_split = None
    best_gain = residual.sum() ** 2 / (hessian.sum() + 1) + 1e-6
    for name, bin_ids in bins.items():
        cum_rows, cum_residual, cum_hessian = (
            np.cumsum(np.bincount(bin_ids, w)) for w in (None, residual, hessian)
        )
        gain = cum_residual**2 / (cum_hessian + 1) + (
            cum_residual[-1] - cum_residual
        ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
        gain[np.minimum(cum_rows, cum_rows[-1] - cum_rows) < _MIN_LEAF_ROWS] = 0
        if gain.max() > best_gain:
            tied_bins = np.flatnonzero(gain == gain.max())
            best_split = (name, int(tied_bins[len(tied_bins) // 2]))
            best_gain = gain.max()
    return best_split


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )
