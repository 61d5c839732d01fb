"""Tests for run tracking, model selection and tuning, using reduced-size ensembles."""

import inspect
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.ml import PipelineModel

from claimforge.ml import tuning
from claimforge.ml.examples import train_test_split, training_set
from claimforge.ml.leaderboard import audit_refreshes, build_leaderboard
from claimforge.ml.metrics import METRICS, regression_metrics
from claimforge.ml.models import PAYMENT_MODELS, get_regressor
from claimforge.ml.tracking import RunStore
from claimforge.operators.cleaning import clean_claims
from claimforge.operators.star import fact_claims
from claimforge.plans import steps
from tests.datasets import make_claim, frame, make_priced_claims
from tests.support import SMALL_MODELS, SimulatedCrash, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path / "tracking"))


@pytest.fixture
def fact(spark):
    """Return facts with payments stepwise in the charge (favoring trees), plus one null payment."""
    rows = make_priced_claims(400, lambda a, b, c: a + (300 if 150 < c < 350 else 10))
    return fact_claims(
        clean_claims(frame(spark, [*rows, make_claim(avg_medicare_payment=None)]))
    )


def test_retraining_appends_runs_and_preserves_history(fact, store):
    linear_models = {"linear_regression": SMALL_MODELS["linear_regression"]}
    scores = steps.train(fact, store, "trial", models=linear_models).first()
    steps.train(fact, store, "trial", models=linear_models)

    first_run, second_run = store.records().orderBy("run_id").collect()
    assert scores.train_rows + scores.test_rows == 400
    assert (first_run.experiment, first_run.run_name) == ("trial", "linear_regression")
    assert first_run.params == {"model": "linear_regression", "test_size": "0.2"}
    assert first_run.metrics == {name: scores[name] for name in METRICS}
    assert first_run.model_path.endswith(f"/{first_run.run_id}/linear_regression")
    assert first_run.refresh_id < second_run.refresh_id


def test_reloaded_best_model_scores_all_facts(fact, store, tmp_path):
    runs = steps.train(fact, store, models=SMALL_MODELS).collect()
    best_run = max(runs, key=lambda run: run.r2)
    assert [run.model for run in runs] == list(SMALL_MODELS)
    assert best_run.model != "linear_regression"
    leaderboard = build_leaderboard(store.runs(), store.metrics())
    assert collect_tuples(leaderboard.where("is_best").select("model")) == [
        (best_run.model,)
    ]

    scored_df = steps.score(fact, store, str(tmp_path / "scored"))
    prediction_counts = scored_df.dropna(subset="prediction").groupBy("model").count()
    assert collect_tuples(prediction_counts) == [(best_run.model, 401)]
    test_df = train_test_split(training_set(scored_df, "prediction")).where("is_test")
    assert regression_metrics(test_df).first().rmse == pytest.approx(best_run.rmse)


def test_scoring_requires_logged_model(fact, store, tmp_path):
    with pytest.raises(LookupError):
        steps.score(fact, store, str(tmp_path / "scored"))


def test_tuning_logs_all_trials_and_saves_only_best_models(fact, store):
    grids = {
        "random_forest": {"trees": (3,), "depth": (1, 3)},
        "gradient_boosting": {"trees": (3,), "depth": (1,), "rate": (0.01, 0.9)},
    }
    runs = tuning.tune(training_set(fact), store, "search", grids)
    trials, best_runs = (
        runs.where(runs.scored_on == split) for split in ("validation", "test")
    )
    assert collect_tuples(trials.select("model_path")) == [(None,)] * 4

    boosting_run, forest_run = best_runs.orderBy("model").collect()
    assert (boosting_run.rate, forest_run.depth) == (0.9, 3)
    assert get_regressor(PipelineModel.load(forest_run.model_path)).getMaxDepth() == 3
    for best_run in (boosting_run, forest_run):
        model_trials = trials.where(trials.model == best_run.model).orderBy("rmse")
        assert model_trials.first()[:4] == best_run[:4]


@pytest.mark.parametrize("name", tuning.DEFAULT_GRIDS)
def test_default_grid_includes_default_hyperparameters(name):
    params = inspect.signature(PAYMENT_MODELS[name]).parameters
    assert all(
        params[key].default in values
        for key, values in tuning.DEFAULT_GRIDS[name].items()
    )


def statuses(store) -> list[tuple]:
    return collect_tuples(
        store.runs().orderBy("run_id").select("run_name", "run_status")
    )


def test_failed_run_is_retained_after_retry(fact, store):
    flaky_fit = Mock(
        wraps=SMALL_MODELS["random_forest"], side_effect=[SimulatedCrash, DEFAULT]
    )
    steps.train_with_retry(
        fact, store, models=SMALL_MODELS | {"random_forest": flaky_fit}
    )
    first_attempt = [("linear_regression", "FINISHED"), ("random_forest", "FAILED")]
    assert statuses(store) == [
        *first_attempt,
        *((name, "FINISHED") for name in SMALL_MODELS),
    ]
    audit = audit_refreshes(store.runs(), store.metrics()).orderBy("refresh_id")
    assert collect_tuples(audit.select("unfinished_runs", "is_complete")) == [
        (1, False),
        (0, True),
    ]


def test_job_fails_after_second_failed_attempt(fact, store):
    with pytest.raises(SimulatedCrash):
        steps.train_with_retry(
            fact, store, models={"doomed": Mock(side_effect=SimulatedCrash)}
        )
    assert statuses(store) == [("doomed", "FAILED")] * 2


def test_status_stays_running_when_process_exits_during_fit(fact, store):
    with pytest.raises(SystemExit):
        steps.train(fact, store, models={"lost": Mock(side_effect=SystemExit)})
    assert statuses(store) == [("lost", "RUNNING")]
