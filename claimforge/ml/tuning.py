"""Hyperparameter grid search for the tree models."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimforge.ml.examples import SEED, cached_split, train_test_split
from claimforge.ml.metrics import METRICS
from claimforge.ml.models import PAYMENT_MODELS
from claimforge.ml.tracking import RunStore, new_id
from claimforge.ml.training import TrainingSession, Trial

Grids = Mapping[str, Mapping[str, Sequence[float]]]

# Each grid includes the default hyperparameters, so tuning never worsens the validation score.
DEFAULT_GRIDS: Grids = {
    "gradient_boosting": {"trees": (20, 100), "depth": (3, 5), "rate": (0.1, 0.3)},
    "random_forest": {"trees": (20, 100), "depth": (3, 5, 7)},
}


class Candidate(NamedTuple):
    """A model name and one combination of hyperparameters."""

    name: str
    settings: dict[str, float]

    def trial(self, scored_on: str) -> Trial:
        """Build the `Trial` used to fit and log this candidate."""
        fit_fn = partial(PAYMENT_MODELS[self.name], **self.settings)
        return Trial(self.name, fit_fn, {**self.settings, "scored_on": scored_on})


def tune(
    examples: DataFrame,
    store: RunStore,
    experiment: str,
    param_grids: Grids = DEFAULT_GRIDS,
) -> DataFrame:
    """Log a run per hyperparameter combination, then refit, log and save the best for each model.

    Candidates are validated on 20% of the training set, so test data does not leak into model
    selection. Returns this search's runs: `scored_on` is 'validation' for the trials and 'test'
    for the refitted best models. Only the latter have a `model_path`.
    """
    candidates = [
        Candidate(name, dict(zip(grid, values)))
        for name, grid in param_grids.items()
        for values in product(*grid.values())
    ]
    session = TrainingSession(store, experiment, new_id())

    train_examples = train_test_split(examples).where(~col("is_test"))
    with cached_split(train_examples, seed=SEED + 1) as validation_split:
        if not validation_split.test_rows:
            raise ValueError(
                "there are too few examples to set any aside for validation"
            )
        trials = [candidate.trial("validation") for candidate in candidates]
        scores = session.run(validation_split, trials, keep_models=False)

    ranked = sorted(zip(candidates, scores), key=lambda pair: pair[1]["rmse"])
    best_candidates = [
        next(c for c, _ in ranked if c.name == name) for name in param_grids
    ]
    with cached_split(examples) as test_split:
        session.run(
            test_split, [candidate.trial("test") for candidate in best_candidates]
        )

    params = col("params")
    metrics = col("metrics")
    return (
        store.records()
        .where(col("refresh_id") == session.refresh_id)
        .select(
            col("run_name").alias("model"),
            params["trees"].cast("int").alias("trees"),
            params["depth"].cast("int").alias("depth"),
            params["rate"].cast("double").alias("rate"),
            params["scored_on"].alias("scored_on"),
            *(metrics[name].alias(name) for name in METRICS),
            "model_path",
        )
    )
