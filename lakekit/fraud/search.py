"""Hyperparameter search that maximizes validation ROC AUC."""

import random
from collections.abc import Sequence
from dataclasses import dataclass

from lakekit.fraud.metrics import METRICS, evaluate
from lakekit.fraud.model import Trainer, TreeParams
from lakekit.session import checkpoint_dataframe

DEFAULT_TRIALS = 30


@dataclass(frozen=True)
class ChoiceParam:
    """A hyperparameter with a discrete set of values."""

    values: Sequence[int]

    def at(self, quantile: float) -> int:
        return self.values[int(quantile * len(self.values))]


@dataclass(frozen=True)
class RangeParam:
    """A continuous hyperparameter with a uniform or log-uniform distribution."""

    low: float
    high: float
    log: bool = False

    def at(self, quantile: float) -> float:
        if self.log:
            return self.low * (self.high / self.low) ** quantile
        return self.low + (self.high - self.low) * quantile


# Candidate values for each hyperparameter.
SEARCH_SPACE = {
    "n_estimators": ChoiceParam((100, 200, 300, 500)),
    "max_depth": ChoiceParam(range(3, 9)),
    "learning_rate": RangeParam(0.01, 0.3, log=True),
    "subsample": RangeParam(0.6, 1.0),
    "colsample": RangeParam(0.6, 1.0),
    "min_child_weight": ChoiceParam((1, 3, 5, 7)),
    "scale_pos_weight": RangeParam(1.0, 10.0),
}


@dataclass(frozen=True)
class Trial:
    """A trial's hyperparameters, tree count after early stopping, and validation metrics."""

    number: int
    params: TreeParams
    tree_count: int
    metrics: dict[str, float | None]


def sample_params(count: int, seed: int) -> list[TreeParams]:
    """Draw a Latin hypercube sample, with one value per parameter from each of `count` strata."""
    rng = random.Random(seed)
    samples = {}
    for name, distribution in SEARCH_SPACE.items():
        strata = rng.sample(range(count), count)
        samples[name] = [
            distribution.at((stratum + rng.random()) / count) for stratum in strata
        ]
    return [
        TreeParams(**dict(zip(samples, values))) for values in zip(*samples.values())
    ]


def search(trainer: Trainer, trials: int = DEFAULT_TRIALS) -> list[Trial]:
    """Fit and evaluate `trials` parameter sets, numbered from 1.

    Trials share passes over the data, so the search runs about one Spark job per tree in the
    longest trial.
    """
    if trials < 1:
        raise ValueError("a search needs at least one trial")
    param_sets = sample_params(trials, trainer.seed)
    tree_counts, scores_df = trainer.try_out(param_sets)
    metrics = evaluate(checkpoint_dataframe(scores_df), by="trial")
    return [
        Trial(number, params, tree_count, metrics.get(number, dict.fromkeys(METRICS)))
        for number, (params, tree_count) in enumerate(
            zip(param_sets, tree_counts), start=1
        )
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest ROC AUC, breaking ties by lowest trial number."""
    return max(trials, key=lambda trial: (trial.metrics["roc_auc"] or 0, -trial.number))
