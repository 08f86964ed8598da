"""Fit a sparse rule ensemble (RuleFit) to a bounded training set.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): shallow boosted trees generate one
candidate rule per root-to-node path, and a logistic regression with a lasso penalty selects a small subset.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.3
_MIN_EXAMPLES_PER_LEAF = 2
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    feature: int
    is_above: bool
    threshold: float


Rule = tuple[Condition, ...]


def generate_candidate_rules(
    features: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Return the distinct paths of boosted trees, shortest first. Each tree randomly subsamples rows and features."""
    rng = np.random.default_rng(seed)
    logits = np.full(len(labels), prior_logit(labels))
    rules: list[Rule] = []
    for _ in range(n_trees):
        probabilities = _sigmoid(logits)
        gradient = labels - probabilities
        hessian = probabilities * (1 - probabilities)
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        columns = rng.permutation(features.shape[1])[: (features.shape[1] + 1) // 2]
        for rule, node_rows, is_leaf in _grow_tree(
            features, gradient, hessian, rows, columns, (), max_depth
        ):
            rules.append(tuple(sorted(rule)))
            if is_leaf:
                leaf_value = gradient[node_rows].sum() / (hessian[node_rows].sum() + 1)
                logits[evaluate_rule(rule, features)] += _LEARNING_RATE * leaf_value
    return sorted(set(rules) - {()}, key=lambda rule: (len(rule), rule))


def fit_lasso(
    matches: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus `penalty` times the weights' L1 norm.

    `matches` has one boolean column per rule. Runs accelerated proximal gradient descent on the distinct rows,
    with centred columns and a restart whenever the momentum opposes the descent direction.
    """
    table = np.column_stack([matches, labels]).astype(bool)
    _, unique_idx, counts = np.unique(
        np.packbits(table, axis=1), axis=0, return_index=True, return_counts=True
    )
    means = matches.mean(axis=0)
    design = np.column_stack([np.ones(len(unique_idx)), matches[unique_idx] - means])
    targets = labels[unique_idx]
    penalties = np.r_[0, np.full(len(means), penalty)]

    def loss(logits: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    weights = lookahead = np.zeros(design.shape[1])
    step_size, momentum_steps = 1.0, 0
    while True:
        logits = design @ lookahead
        gradient = (counts * (_sigmoid(logits) - targets)) @ design
        step_size *= 1.2
        while True:
            raw_weights = lookahead - step_size * gradient
            new_weights = np.sign(raw_weights) * np.maximum(
                np.abs(raw_weights) - step_size * penalties, 0
            )
            delta = new_weights - lookahead
            if (
                loss(design @ new_weights)
                <= loss(logits)
                + gradient @ delta
                + delta @ delta / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        if np.abs(delta).max() <= _TOLERANCE * step_size * penalty:
            return float(new_weights[0] - means @ new_weights[1:]), new_weights[1:]
        momentum_steps = (
            0 if delta @ (new_weights - weights) < 0 else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)


def deduplicate_rules(rules: list[Rule], features: np.ndarray) -> list[Rule]:
    """Deduplicate rules that split the examples in the same way, keeping the first."""
    first_by_split: dict[bytes, Rule] = {}
    for rule in rules:
        matches = evaluate_rule(rule, features)
        first_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    return list(first_by_split.values())


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    matches = np.ones(len(features), bool)
    for feature, is_above, threshold in rule:
        matches &= (features[:, feature] > threshold) == is_above
    return matches


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[tuple[Rule, np.ndarray, bool]]:
    """Grow a tree, yielding each node's path, its row indices and whether it is a leaf."""
    splits = [
        (*_best_split(features[rows, i], gradient[rows], hessian[rows]), int(i))
        for i in columns
        if max_depth
    ]
    gain, threshold, column = max(splits, default=(0, 0, 0))
    yield path, rows, gain <= 0
    if gain > 0:
        for is_above in (False, True):
            child_rows = rows[(features[rows, column] > threshold) == is_above]
            child_path = (*path, Condition(column, is_above, threshold))
            yield from _grow_tree(
                features,
                gradient,
                hessian,
                child_rows,
                columns,
                child_path,
                max_depth - 1,
            )


def _best_split(
    values: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, float]:
    """Return the gain of the best split between two adjacent values, and their midpoint as the threshold."""
    order = np.argsort(values)
    values = values[order]
    cum_grad = np.cumsum(gradient[order])
    cum_hess = np.cumsum(hessian[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    splits = splits[
        (splits + 1 >= _MIN_EXAMPLES_PER_LEAF)
        & (len(values) - splits > _MIN_EXAMPLES_PER_LEAF)
    ]
    if not splits.size:
        return 0.0, 0.0
    gains = cum_grad[splits] ** 2 / (cum_hess[splits] + 1) + (
        cum_grad[-1] - cum_grad[splits]
    ) ** 2 / (cum_hess[-1] - cum_hess[splits] + 1)
    best = splits[gains.argmax()]
    return (
        float(gains.max() - cum_grad[-1] ** 2 / (cum_hess[-1] + 1)),
        float(values[best] + values[best + 1]) / 2,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
