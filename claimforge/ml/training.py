"""Model training and evaluation with run tracking, including failed runs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel

from claimforge.ml.cells import TrainingData
from claimforge.ml.comparison import FitFunction, Scores, compare_models
from claimforge.ml.examples import Split
from claimforge.ml.tracking import Run, RunStore
from claimforge.session import MAX_CONCURRENT_JOBS, run_concurrently


class Trial(NamedTuple):
    """A model to fit and the parameters to log with its run."""

    name: str
    fit: FitFunction
    params: Mapping[str, object] | None = None


@dataclass(frozen=True)
class TrainingSession:
    """A group of runs logged to `store` under the same experiment and `refresh_id`."""

    store: RunStore
    experiment: str
    refresh_id: int

    def run(
        self,
        split: Split,
        trials: Sequence[Trial],
        at_once: int = MAX_CONCURRENT_JOBS,
        keep_models: bool = True,
    ) -> list[Scores]:
        """Fit each trial, log it as a run, and return the test metrics in trial order.

        Trials start in order, in concurrent batches of `at_once`, and are logged as RUNNING first.
        A failed fit is logged as FAILED and no further batch starts. Successfully fitted models
        are still evaluated in one pass and logged before the first error is re-raised.
        """
        spark = self.store.spark
        train_data = TrainingData(split.train)
        errors: list[Exception] = []

        def fit_trial(
            started_trial: tuple[Run, Trial],
        ) -> tuple[Run, PipelineModel] | None:
            run, trial = started_trial
            try:
                return run, trial.fit(train_data)
            except Exception as exc:
                errors.append(exc)
                self.store.fail_run(run)
                return None

        def log_result(result: tuple[tuple[Run, PipelineModel], Scores]) -> None:
            (run, model), metrics = result
            self.store.log_run(run, metrics, model if keep_models else None)

        fitted_runs = []
        for offset in range(0, len(trials), at_once):
            batch = [
                (self._start(trial), trial)
                for trial in trials[offset : offset + at_once]
            ]
            fitted_runs += filter(None, run_concurrently(spark, fit_trial, batch))
            if errors:
                break
        scores = compare_models([model for _, model in fitted_runs], split.test)
        run_concurrently(spark, log_result, zip(fitted_runs, scores))
        if errors:
            raise errors[0]
        return scores

    def _start(self, trial: Trial) -> Run:
        return self.store.start_run(
            self.experiment, self.refresh_id, trial.name, trial.params
        )
