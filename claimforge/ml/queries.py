"""Model training and reporting queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.ml import (
    diagnostics,
    drift,
    leaderboard,
    least_squares,
    models,
    provider_models,
    robust,
    tuning,
)
from claimforge.ml.comparison import FitFunction
from claimforge.ml.examples import cached_split, train_test_split, training_set
from claimforge.ml.metrics import regression_metrics
from claimforge.ml.tracking import RunStore
from claimforge.sources.tables import read_clean_claims, read_revisions, read_table
from claimforge.storage import resolve_output_dir


def _load_examples(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return training_set(read_clean_claims(spark, data_dir), *extra_columns)


def _predict_held_out(examples: DataFrame, fit_fn: FitFunction) -> DataFrame:
    with cached_split(examples) as split:
        model = fit_fn(split.train)
    return models.predict(
        model, train_test_split(examples).where("is_test").drop("is_test")
    )


def _read_runs_and_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_runs"), read_table(
        spark, data_dir, "run_metrics"
    )


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every example with its deterministic 80/20 train/test assignment."""
    return train_test_split(_load_examples(spark, data_dir))


def linear_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear payment model and return its coefficients."""
    with cached_split(_load_examples(spark, data_dir)) as split:
        return diagnostics.coefficients(models.linear_regression(split.train), split)


def forest_payment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for the test set."""
    return _predict_held_out(_load_examples(spark, data_dir), models.random_forest)


def boosted_payment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient-boosted tree predictions for the test set."""
    return _predict_held_out(_load_examples(spark, data_dir), models.gradient_boosting)


def holdout_error_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's test error and bias by provider type."""
    examples = _load_examples(spark, data_dir, "provider_type")
    predictions = _predict_held_out(examples, models.linear_regression)
    return regression_metrics(predictions, ["provider_type"]).select(
        "provider_type", "test_rows", "bias", "mae", "rmse", "r2"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    with cached_split(_load_examples(spark, data_dir)) as split:
        return diagnostics.feature_importance(models.random_forest(split.train), split)


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test error after each boosting round to show where overfitting starts."""
    with cached_split(_load_examples(spark, data_dir)) as split:
        return diagnostics.boosting_curve(models.gradient_boosting(split.train), split)


def baseline_payment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean baselines that any payment model should outperform."""
    return diagnostics.baseline_scores(
        _load_examples(spark, data_dir, "place_of_service")
    )


def cross_validate_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation to measure the linear model's sensitivity to the split."""
    return least_squares.cross_validate(_load_examples(spark, data_dir))


def linear_models_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate linear payment model for each provider type."""
    examples = _load_examples(spark, data_dir, "provider_type")
    return least_squares.fit_and_evaluate_per_group(examples, ["provider_type"])


def robust_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and summarize a Huber payment model that is robust to outlier claims."""
    with cached_split(_load_examples(spark, data_dir)) as split:
        return robust.summarize_robust_model(split)


def tune_tree_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the tree models' hyperparameters, log every trial and save the best models."""
    store = RunStore(spark, resolve_output_dir(spark, output, "tracking"))
    return tuning.tune(_load_examples(spark, data_dir), store, "tree-tuning")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each quarter's claims and the training data."""
    claims = read_clean_claims(spark, data_dir)
    revisions = read_revisions(spark, data_dir)
    return drift.quarterly_drift(claims, revisions)


def model_comparison_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refresh's logged metrics, formatted for display, with the best model flagged."""
    return leaderboard.build_leaderboard(*_read_runs_and_metrics(spark, data_dir))


def experiment_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion model to serve for each experiment."""
    return leaderboard.select_champions(*_read_runs_and_metrics(spark, data_dir))


def training_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which refreshes are missing a finished, saved and evaluated run for some model."""
    return leaderboard.audit_refreshes(*_read_runs_and_metrics(spark, data_dir))


def model_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's score across refreshes and flag degradations."""
    return leaderboard.metric_trend(*_read_runs_and_metrics(spark, data_dir))


def provider_charge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's price level, controlling for procedure mix."""
    return provider_models.fit_charge_effects(read_clean_claims(spark, data_dir))


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into eight segments by claim count, service volume and price."""
    return provider_models.cluster_providers(read_clean_claims(spark, data_dir))
