"""Tests for payment models using closed-form solutions, brute force and held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, spark_partition_id

from claimforge.ml import cells, diagnostics, least_squares, models, queries, robust
from claimforge.ml.examples import FEATURES, LABEL, cached_split, training_set
from claimforge.ml.metrics import METRICS, regression_metrics
from claimforge.operators.cleaning import clean_claims
from claimforge.session import create_small_df
from claimforge.sources.tables import read_clean_claims
from tests.datasets import make_claim, frame, make_priced_claims, write_tables
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def split(spark, sample_dir):
    with cached_split(
        training_set(read_clean_claims(spark, sample_dir))
    ) as train_test_split:
        yield train_test_split


@pytest.fixture(scope="module")
def forest(split):
    return models.random_forest(split.train)


@pytest.fixture(scope="module")
def boosted(split):
    return models.gradient_boosting(split.train)


def make_training_set(spark, rows):
    return training_set(clean_claims(frame(spark, rows)))


def scores(model, examples):
    return regression_metrics(models.predict(model, examples)).first()


def test_metrics_match_mllib_evaluator(spark):
    predictions_df = create_small_df(
        spark, [(1, 1), (2, 2), (3, 4)], f"{LABEL} double, prediction double"
    )
    metrics = regression_metrics(predictions_df).first()
    for name in METRICS:
        evaluator = RegressionEvaluator(labelCol=LABEL, metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(predictions_df))
    assert (
        regression_metrics(predictions_df.withColumn(LABEL, lit(0.1))).first().r2
        is None
    )


def test_least_squares_recovers_linear_coefficients(spark):
    examples = make_training_set(
        spark, make_priced_claims(50, lambda a, b, c: 50 + 2 * a - b + 0.5 * c)
    )
    regressor = models.linear_regression(examples).stages[-1]
    assert [regressor.intercept, *regressor.coefficients] == pytest.approx(
        [50, 2, -1, 0.5]
    )


@pytest.mark.parametrize(
    "services", ["20.1D", "total_beneficiaries", "avg_submitted_charge / 3"]
)
def test_least_squares_handles_collinear_feature(spark, services):
    examples = make_training_set(
        spark, make_priced_claims(50, lambda _, b, c: b + 0.5 * c)
    )
    examples = examples.withColumn("total_services", expr(services))
    assert scores(models.linear_regression(examples), examples).rmse < 1e-4
    assert_same_rows(
        least_squares.cross_validate(examples).select("rmse"), [(0.0,)] * 5, 1e-9
    )
    per_code_df = least_squares.fit_and_evaluate_per_group(examples, ["hcpcs_code"])
    assert collect_tuples(
        per_code_df.select("intercept", *least_squares.SLOPES, "rmse")
    ) == [(None,) * 5]


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_ensemble_size_accuracy_and_persistence(request, split, tmp_path, name):
    model = request.getfixturevalue(name)
    trees = models.get_regressor(model).trees
    assert len(trees) == 100
    assert max(tree.depth for tree in trees) == 5

    ensemble_metrics = scores(model, split.test)
    linear_metrics = scores(models.linear_regression(split.train), split.test)
    assert ensemble_metrics.r2 > 0.5 and ensemble_metrics.mae < linear_metrics.mae

    models.save_model(model, str(tmp_path / name))
    reloaded = PipelineModel.load(str(tmp_path / name))
    assert_same_rows(
        models.predict(reloaded, split.test), models.predict(model, split.test)
    )


def test_forest_is_independent_of_partitioning(forest, split):
    refitted = models.random_forest(split.train.repartition(5))
    assert scores(refitted, split.test).rmse == pytest.approx(
        scores(forest, split.test).rmse
    )


def test_cells_preserve_example_count_and_label_sum(split):
    cells_df = cells.TrainingData(split.train).cells()
    weight = col(cells.WEIGHT_COLUMN)
    totals_df = cells_df.agg(F.sum(weight), F.sum(weight * col(LABEL)))
    assert_same_rows(totals_df, split.train.agg(count("*"), F.sum(LABEL)), 1e-12)
    assert max(cells_df.agg(*map(F.max, cells.BIN_COLUMNS)).first()) <= len(
        cells.EDGE_QUANTILES
    )


def test_binning_keeps_all_examples_and_spreads_duplicates_across_partitions(split):
    duplicates_df = split.train.limit(1).withColumn(
        "copy", explode(expr("sequence(1, 123456)"))
    )
    examples = split.train.unionByName(duplicates_df.drop("copy"))
    binned_df = cells.TrainingData(examples).binned()
    assert_same_rows(binned_df.groupBy(LABEL).count(), examples.groupBy(LABEL).count())
    assert (
        binned_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 60_000
    )


def test_trees_differ_on_ten_examples_and_predictions_stay_in_label_range(spark):
    examples = make_training_set(
        spark, make_priced_claims(10, lambda a, b, c: 1000 + c)
    )
    forest = models.random_forest(examples, trees=20)
    distinct_trees = {
        tree.toDebugString.split("\n", 1)[1]
        for tree in models.get_regressor(forest).trees
    }
    assert len(distinct_trees) > 15
    predictions_df = models.predict(forest, examples).select(LABEL, "prediction")
    labels, predictions = zip(*collect_tuples(predictions_df))
    assert min(labels) < min(predictions) and max(predictions) < max(labels)


def test_boosting_on_cells_matches_manual_boosting_on_all_examples(split):
    model = models.gradient_boosting(split.train, trees=3, depth=2, rate=0.1)
    binner, assembler, _ = model.stages
    numeric_bins = {name: col(name) + 0 for name in cells.BIN_COLUMNS}
    df = assembler.transform(binner.transform(split.train).withColumns(numeric_bins))

    df = df.withColumn("so_far", lit(0.0))
    for rate in (1.0, 0.1, 0.1):
        df = df.withColumn("residual", col(LABEL) - col("so_far"))
        tree = DecisionTreeRegressor(labelCol="residual", maxDepth=2, maxBins=200).fit(
            df
        )
        cumulative_prediction = col("so_far") + rate * col("prediction")
        df = (
            tree.transform(df)
            .withColumn("so_far", cumulative_prediction)
            .drop("prediction")
        )

    predictions_df = models.predict(model, split.train).select(*FEATURES, "prediction")
    assert_same_rows(predictions_df, df.select(*FEATURES, "so_far"), 1e-9)


def test_boosting_curve_decreases_to_final_model_rmse(boosted, split):
    curve = diagnostics.boosting_curve(boosted, split).toPandas()
    assert list(curve.round_no) == list(range(1, 101))
    assert curve.train_rmse.diff().max() < 1e-9
    assert curve.train_rmse.iloc[-1] == pytest.approx(scores(boosted, split.train).rmse)
    assert curve.test_rmse.iloc[-1] == pytest.approx(scores(boosted, split.test).rmse)
    assert list(curve.index[curve.is_best]) == [curve.test_rmse.idxmin()]


def test_submitted_charge_has_highest_feature_importance(forest, split):
    ranked = diagnostics.feature_importance(forest, split).orderBy("rank_no").collect()
    importances = [row.importance for row in ranked]
    assert ranked[0].feature == "avg_submitted_charge"
    assert sum(importances) == pytest.approx(1) and importances == sorted(
        importances, reverse=True
    )


def test_held_out_labels_do_not_leak_into_forest(spark, tmp_path):
    def predict_by_provider(name: str, rows: list[dict]) -> dict[int, float]:
        data_dir = write_tables(tmp_path / name, raw_claims=rows)
        predictions_df = queries.forest_payment_predictions(spark, data_dir)
        return dict(collect_tuples(predictions_df.select("provider_id", "prediction")))

    rows = make_priced_claims(300, lambda a, b, c: c / 2)
    held_out = predict_by_provider("honest", rows)
    assert 40 < len(held_out) < 80 and all(
        2.5 <= value <= 250 for value in held_out.values()
    )

    for provider_id in held_out:
        rows[provider_id]["avg_mdcr_pymt_amt"] = 1e9
    assert predict_by_provider("spoilt", rows) == pytest.approx(held_out, rel=1e-12)


@pytest.mark.parametrize("fit", [models.random_forest, models.gradient_boosting])
@pytest.mark.parametrize("copies", [1, 200])
def test_trees_learn_label_of_single_repeated_claim(spark, fit, copies):
    examples = make_training_set(spark, [make_claim()] * copies)
    assert scores(fit(examples, trees=10), examples).mae == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_robust_model_minimizes_huber_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    threshold = robust.HUBER_THRESHOLD
    examples = queries.training_split(spark, data_dir).toPandas()
    design_matrix = np.column_stack([np.ones(len(examples)), examples[FEATURES]])
    labels = examples[LABEL].to_numpy()
    is_test = examples.is_test.to_numpy()
    x, y = design_matrix[~is_test], labels[~is_test]

    def huber_loss(weights):
        abs_error = abs(y - x @ weights)
        return np.where(
            abs_error <= threshold,
            abs_error**2 / 2,
            threshold * (abs_error - threshold / 2),
        ).mean()

    coefficients = np.zeros(4)
    for _ in range(500):
        sqrt_weights = np.sqrt(
            threshold / np.maximum(abs(y - x @ coefficients), threshold)
        )
        coefficients = np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights)[0]

    row = queries.robust_payment_model(spark, data_dir).first()
    assert row.train_rows == len(y)
    assert [row.mean_loss, huber_loss(row[:4])] == pytest.approx(
        [huber_loss(coefficients)] * 2
    )
    assert row.test_mae == pytest.approx(
        abs(labels - design_matrix @ row[:4])[is_test].mean()
    )


def test_robust_model_is_insensitive_to_single_payment_outlier(spark):
    rows = [
        *make_priced_claims(200, lambda a, b, c: c / 2),
        make_claim(avg_medicare_payment=1e7),
    ]
    (*_, charge_slope), _ = robust.fit_huber(make_training_set(spark, rows))
    assert math.isclose(charge_slope, 0.5, rel_tol=0.01)
