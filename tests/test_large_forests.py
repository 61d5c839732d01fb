"""Tests for fitting and scoring trees on binned feature cells to limit passes over large data."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor

from claimforge.ml import cells, comparison, models
from claimforge.ml.examples import LABEL
from claimforge.ml.metrics import METRICS, regression_metrics
from tests.support import SMALL_MODELS, assert_same_rows, collect_tuples, inject_crash


@pytest.fixture(scope="module")
def examples(spark):
    """Return 3,000 examples, each twice, in 30 cells. Payment is a noisy step function of charge."""
    return spark.range(6_000).selectExpr(
        "double(id % 2) AS total_services",
        "id % 3 AS total_beneficiaries",
        "double(id % 5) AS avg_submitted_charge",
        f"if(id % 5 = 2, 300D, 40D) + pmod(hash(id % 3000), 1000) / 100 AS {LABEL}",
    )


def test_bootstrap_samples_individual_examples_regardless_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(cells, "EXAMPLES_PER_LOT", 50)
    samples = cells.TrainingData(examples).bootstraps(20, 1)
    sampled_cells = np.array([sorted(collect_tuples(sample)) for sample in samples])
    means = sampled_cells[..., -2]
    weights = sampled_cells[..., -1]
    assert weights.mean() == pytest.approx(200, rel=0.01)
    assert weights.var() == pytest.approx(200, rel=0.2)
    # Variance of the mean of 200 labels drawn uniformly from a range of width 10.
    assert means.var(axis=0, ddof=1).mean() == pytest.approx(10**2 / 12 / 200, rel=0.2)
    repartitioned_samples = cells.TrainingData(examples.repartition(3)).bootstraps(2, 1)
    assert_same_rows(repartitioned_samples[1], samples[1], 1e-12)


def test_forest_fitted_on_cells_matches_baseline_and_reloads(
    examples, monkeypatch, tmp_path
):
    baseline = models.random_forest(examples, trees=8, depth=2)
    monkeypatch.setattr(models, "MAX_EXAMPLES_AT_ONCE", 1_000)
    with inject_crash(RandomForestRegressor, "fit"):
        forest = models.random_forest(examples, trees=8, depth=2)
    assert_same_rows(
        models.predict(forest, examples), models.predict(baseline, examples), 0.01
    )

    models.save_model(forest, str(tmp_path / "forest"))
    reloaded = PipelineModel.load(str(tmp_path / "forest"))
    assert_same_rows(
        models.predict(reloaded, examples), models.predict(forest, examples)
    )
    regressor = models.get_regressor(reloaded)
    assert (
        [tree.depth for tree in regressor.trees]
        == [regressor.getMaxDepth()] * 8
        == [2] * 8
    )
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in regressor.trees}) == 8
    assert regressor.featureImportances[2] > 0.99


def test_trees_predict_once_per_cell_and_match_per_example_metrics(examples):
    training_data = cells.TrainingData(examples)
    fitted_models = [fit(training_data) for fit in SMALL_MODELS.values()]
    test_df = examples.withColumn(
        "total_services", examples[LABEL] % 0.25 + examples.total_services
    )
    with patch.object(comparison, "predict", wraps=models.predict) as predict_spy:
        scores = comparison.compare_models(fitted_models, test_df)
    assert [call.args[1].count() for call in predict_spy.call_args_list] == [
        6_000,
        30,
        30,
    ]
    for model, actual in zip(fitted_models, scores):
        expected = (
            regression_metrics(models.predict(model, test_df)).select(*METRICS).first()
        )
        assert actual == pytest.approx(expected.asDict(), rel=1e-9)
