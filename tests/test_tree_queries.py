"""Tests for tree model queries, using a known payment function plus edge-case rows.

Boosting uses fewer trees here; `test_models` covers the full 100-tree model.
"""

from functools import partial

import pytest

from claimforge.ml import models, queries, tuning
from claimforge.ml.examples import FEATURES, LABEL, SPLIT_KEY
from claimforge.ml.metrics import regression_metrics
from claimforge.plans import queries as jobs
from claimforge.sources.tables import read_clean_claims
from tests.datasets import make_claim, make_priced_claims, write_tables
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write claims with payments stepwise in the charge, which trees fit but linear models cannot."""
    rows = make_priced_claims(
        600, lambda a, b, charge: 300 if 150 < charge < 350 else 40
    )
    edge_case_rows = [
        *[
            make_claim(provider_id=None),
            make_claim(hcpcs_code=None),
            make_claim(hcpcs_code=""),
        ]
        * 3,
        *(make_claim(avg_medicare_payment=payment) for payment in (None, 0, -5)),
        *(make_claim(**{feature: None}) for feature in FEATURES),
    ]
    return write_tables(
        tmp_path_factory.mktemp("priced"), raw_claims=rows + edge_case_rows
    )


@pytest.fixture(autouse=True)
def short_boosting(monkeypatch):
    fit = partial(models.gradient_boosting, trees=5)
    monkeypatch.setattr(models, "gradient_boosting", fit)
    monkeypatch.setitem(models.PAYMENT_MODELS, "gradient_boosting", fit)


@pytest.fixture
def held_out(spark, data_dir):
    return queries.training_split(spark, data_dir).where("is_test").drop("is_test")


@pytest.mark.parametrize(
    "query", [queries.forest_payment_predictions, queries.boosted_payment_predictions]
)
def test_predictions_cover_holdout_set_with_high_r2(spark, data_dir, held_out, query):
    predictions_df = query(spark, data_dir)
    assert_same_rows(predictions_df.drop("prediction"), held_out)
    assert regression_metrics(predictions_df).first().r2 > 0.8


def test_feature_importance_ranks_predictive_feature_first(spark, data_dir):
    top_feature = (
        queries.forest_feature_importance(spark, data_dir).where("rank_no = 1").first()
    )
    assert (
        top_feature.feature == "avg_submitted_charge" and top_feature.importance > 0.9
    )


def test_final_boosting_round_matches_prediction_rmse(spark, data_dir):
    final_round = (
        queries.boosting_round_curve(spark, data_dir).where("round_no = 5").first()
    )
    scores = regression_metrics(
        queries.boosted_payment_predictions(spark, data_dir)
    ).first()
    assert (final_round.test_rows, final_round.test_rmse) == (
        scores.test_rows,
        pytest.approx(scores.rmse),
    )


def test_all_models_use_same_train_test_split(spark, data_dir, held_out):
    linear_run, *tree_runs = jobs.train_payment_models(spark, data_dir).collect()
    test_rows = held_out.count()
    assert {run[1:3] for run in (linear_run, *tree_runs)} == {
        (609 - test_rows, test_rows)
    }
    assert linear_run.r2 < 0.1 and all(
        run.r2 > 0.8 and run.mae <= run.rmse for run in tree_runs
    )


def test_best_model_scoring_includes_unpaid_claims(spark, data_dir):
    scored_df = jobs.score_with_best_model(spark, data_dir).dropna(subset="prediction")
    facts_df = read_clean_claims(spark, data_dir).select(*SPLIT_KEY, *FEATURES, LABEL)
    assert_same_rows(scored_df.drop("model", "prediction"), facts_df)
    ((model,),) = collect_tuples(scored_df.select("model").distinct())
    assert model != "linear_regression"


def test_tuning_selects_best_tree_depth(spark, data_dir, monkeypatch):
    for name in tuning.DEFAULT_GRIDS:
        monkeypatch.setitem(
            tuning.DEFAULT_GRIDS, name, {"trees": (2,), "depth": (1, 2)}
        )
    best_runs = (
        queries.tune_tree_models(spark, data_dir).where("scored_on = 'test'").collect()
    )
    assert [(run.depth, run.r2 > 0.8) for run in best_runs] == [(2, True)] * 2
