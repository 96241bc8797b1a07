"""Gradient boosting tests and an exhaustive-search reference implementation."""

import logging
import math

import numpy as np
import pytest
from peakcast.models.params import SEARCH_SPACE, BoostParams, Budget, propose_trials
from peakcast.operators.splits import walk_forward_folds
from tests.support import minute


def make_training_data(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate low-cardinality features with some NaNs, and labels that depend on three features and are often 0."""
    rng = np.random.default_rng(seed)
    x = rng.integers(-4, 8, (num_rows, 11)).astype(float)
    x[rng.random(num_rows) < 0.2, 1] = math.nan
    log_mean = (
        0.3 * x[:, 0] + np.where(np.isnan(x[:, 1]), -2.0, 0.2 * x[:, 1]) + (x[:, 5] > 2)
    )
    return x, rng.poisson(np.exp(log_mean)) * rng.gamma(9, 1 / 9, num_rows)


def to_feature_rows(
    x: np.ndarray, y: np.ndarray, sensor_id: int = 1, start: int = 0
) -> list[tuple]:
    return [
        (sensor_id, minute(start + n), row[0], y[n], *row[1:-1], int(row[-1]))
        for n, row in enumerate(x.tolist())
    ]


def soft_threshold(gradient_sum: float, params: BoostParams) -> float:
    return np.sign(gradient_sum) * max(abs(gradient_sum) - params.reg_alpha, 0)


def exhaustive_split(
    leaf_mask: np.ndarray,
    x: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    params: BoostParams,
) -> list:
    """Return the child masks of the best split, or an empty list if no gain exceeds ``gamma``.

    Every threshold is evaluated with missing values routed to each side.
    """

    def score(mask):
        return soft_threshold(grad[mask].sum(), params) ** 2 / (
            hess[mask].sum() + params.reg_lambda
        )

    thresholds = [
        (column, value) for column in x.T for value in [*np.unique(column), math.inf]
    ]
    left_masks = [
        (column < value) | (np.isnan(column) & missing_left)
        for column, value in thresholds
        for missing_left in (False, True)
    ]
    splits = [
        [leaf_mask & left_mask, leaf_mask & ~left_mask] for left_mask in left_masks
    ]
    valid_splits = [
        split
        for split in splits
        if min(hess[child].sum() for child in split) >= params.min_child_weight
    ]
    gains = [sum(map(score, split)) - score(leaf_mask) for split in valid_splits]
    return (
        valid_splits[np.argmax(gains)] if max(gains, default=0) > params.gamma else []
    )


def exhaustive_boosting(
    x: np.ndarray, y: np.ndarray, params: BoostParams, budget: Budget
) -> tuple[np.ndarray, list]:
    """Fit directly on the raw rows and return the final predictions and the loss after each round."""
    p = params.tweedie_variance_power
    prediction = np.full(len(y), np.expm1(np.log1p(y).mean()))
    losses = []
    trees = []

    def compute_grad_hess():
        a = y * prediction ** (1 - p)
        b = prediction ** (2 - p)
        return b - a, (2 - p) * b + (p - 1) * a

    while len(losses) < budget.max_rounds:
        if budget.overlap or not trees:
            trees.append({"depth": 0, "open": [np.ones(len(y), bool)], "closed": []})
        for tree in trees:
            splits = [
                (leaf, exhaustive_split(leaf, x, *compute_grad_hess(), params))
                for leaf in tree["open"]
            ]
            tree.update(depth=tree["depth"] + 1, open=[])
            tree["closed"] += [leaf for leaf, split in splits if not split]
            children = [child for _, split in splits for child in split]
            tree["open" if tree["depth"] < params.max_depth else "closed"] += children
        if trees[0]["open"]:
            continue
        leaves = trees.pop(0)["closed"]
        for _ in range(
            min(
                max(1, round(budget.stage_rate / params.eta)),
                budget.max_rounds - len(losses),
            )
        ):
            grad, hess = compute_grad_hess()
            for leaf in leaves:
                leaf_weight = -soft_threshold(grad[leaf].sum(), params) / (
                    hess[leaf].sum() + params.reg_lambda
                )
                prediction[leaf] *= np.exp(params.eta * leaf_weight)
            losses.append(
                np.mean(
                    -y * prediction ** (1 - p) / (1 - p)
                    + prediction ** (2 - p) / (2 - p)
                )
            )
    return prediction, losses


def test_trials_are_reproducible_and_cover_search_space_evenly():
    trials = propose_trials(20, seed=42)
    assert trials == propose_trials(20, seed=42) != propose_trials(20, seed=43)
    assert all(
        low <= getattr(trial, name) <= high
        for trial in trials
        for name, (low, high, _) in SEARCH_SPACE.items()
    )
    assert sorted(trial.max_depth for trial in trials) == sorted([2, 3, 4, 5, 6] * 4)
    assert sum(trial.eta < math.sqrt(0.005 * 0.3) for trial in trials) == 10
