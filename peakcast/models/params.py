"""Training hyperparameters and their search space."""

import math
import random
from typing import NamedTuple

SEED = 42
MAX_ROUNDS = 2000
PATIENCE = 50
TRIALS = 20


class BoostParams(NamedTuple):
    """Gradient boosting hyperparameters.

    Attributes:
        tweedie_variance_power: Between 1 (Poisson) and 2 (gamma), exclusive.
        eta: Learning rate.
        gamma: Minimum gain required to split a node.
        max_depth: Maximum number of splits from root to leaf.
        min_child_weight: Minimum sum of Hessians in a leaf.
        subsample: Fraction of rows sampled for each tree.
        colsample_bytree: Fraction of features sampled for each tree.
        reg_lambda: L2 penalty on leaf values.
        reg_alpha: L1 penalty on leaf values.
    """

    tweedie_variance_power: float = 1.7
    eta: float = 0.2
    gamma: float = 1.0
    max_depth: int = 3
    min_child_weight: int = 20
    subsample: float = 0.7
    colsample_bytree: float = 0.7
    reg_lambda: float = 1.0
    reg_alpha: float = 0.5


class Budget(NamedTuple):
    """Training budget: up to ``max_rounds`` trees, stopping after ``patience`` rounds without a lower validation loss.

    Attributes:
        overlap: Whether to start a tree before the previous trees are finished, which saves one pass per level.
        stage_rate: If 0, each tree draws its own sample and searches for its own splits. If positive, consecutive trees
            share both until their learning rates sum to roughly this value, which saves passes but changes the model.
    """

    max_rounds: int = MAX_ROUNDS
    patience: int | None = PATIENCE
    seed: int = SEED
    overlap: bool = True
    stage_rate: float = 0.0

    def fixed(self, rounds: int) -> "Budget":
        """Return a copy that trains exactly ``rounds`` trees, without early stopping."""
        return self._replace(max_rounds=rounds, patience=None)


class ParamRange(NamedTuple):
    """Inclusive search range for a hyperparameter. Integer bounds produce integer values."""

    low: float
    high: float
    log: bool = False

    def at(self, share: float) -> float:
        """Return the value at quantile ``share`` of the range."""
        if isinstance(self.low, int):
            return self.low + math.floor(share * (self.high - self.low + 1))
        return (
            self.low * (self.high / self.low) ** share
            if self.log
            else self.low + share * (self.high - self.low)
        )


# Search range for each hyperparameter.
SEARCH_SPACE = {
    "tweedie_variance_power": ParamRange(1.1, 1.9),
    "eta": ParamRange(0.005, 0.3, log=True),
    "gamma": ParamRange(0.0, 5.0),
    "max_depth": ParamRange(2, 6),
    "min_child_weight": ParamRange(5, 20),
    "subsample": ParamRange(0.5, 0.8),
    "colsample_bytree": ParamRange(0.5, 0.8),
    "reg_lambda": ParamRange(0.0, 2.0),
    "reg_alpha": ParamRange(0.0, 2.0),
}


def propose_trials(
    count: int = TRIALS, seed: int = SEED, space: dict[str, ParamRange] = SEARCH_SPACE
) -> list[BoostParams]:
    """Generate hyperparameter sets by Latin hypercube sampling (McKay, Beckman and Conover 1979).

    Each range is divided into ``count`` equal strata, and each stratum is sampled once. No trial depends on the result
    of another, so all of them can be trained in parallel.
    """
    rng = random.Random(seed)
    strata = {name: rng.sample(range(count), count) for name in space}
    return [
        BoostParams(
            **{
                name: space[name].at((strata[name][trial] + rng.random()) / count)
                for name in space
            }
        )
        for trial in range(count)
    ]
