"""Diagnostics for fitted models and baselines to compare them against."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from claimforge.ml.cells import WEIGHT_COLUMN
from claimforge.ml.examples import FEATURES, LABEL, Split, train_test_split
from claimforge.ml.metrics import METRICS, regression_metrics
from claimforge.ml.models import get_regressor
from claimforge.operators.skew import skew_aware_join
from claimforge.session import create_small_df
from claimforge.storage import materialize


def coefficients(linear_model: PipelineModel, split: Split) -> DataFrame:
    """Return the intercept and feature coefficients in the original feature units."""
    regressor = get_regressor(linear_model)
    terms = zip(
        ["intercept", *FEATURES],
        [regressor.intercept, *regressor.coefficients.toArray()],
    )
    rows = [(term, value, split.train_rows) for term, value in terms]
    schema = "term string, coefficient double, train_rows long"
    return create_small_df(split.train.sparkSession, rows, schema)


def feature_importance(forest_model: PipelineModel, split: Split) -> DataFrame:
    """Rank features by importance: their share of the squared error reduction from tree splits."""
    importances = zip(
        FEATURES, get_regressor(forest_model).featureImportances.toArray()
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (*pair, rank, split.train_rows) for rank, pair in enumerate(ranked, start=1)
    ]
    schema = "feature string, importance double, rank_no int, train_rows long"
    return create_small_df(split.train.sparkSession, rows, schema)


def boosting_curve(gbt_model: PipelineModel, split: Split) -> DataFrame:
    """Return train and test RMSE after each boosting iteration, using one pass over each set."""
    *feature_stages, regressor = gbt_model.stages

    def compute_rmse_curve(examples: DataFrame, row_count: int) -> list[float | None]:
        if not row_count:
            return [None] * regressor.getNumTrees
        prepared = (
            PipelineModel(feature_stages)
            .transform(examples)
            .withColumn(WEIGHT_COLUMN, lit(1))
        )
        return [
            math.sqrt(mse)
            for mse in regressor.evaluateEachIteration(prepared, "squared")
        ]

    train_rmse = compute_rmse_curve(split.train, split.train_rows)
    test_rmse = compute_rmse_curve(split.test, split.test_rows)
    best_iteration = test_rmse.index(min(test_rmse)) if split.test_rows else None
    rows = [
        (
            i + 1,
            split.train_rows,
            split.test_rows,
            train_rmse[i],
            test_rmse[i],
            i == best_iteration,
        )
        for i in range(len(train_rmse))
    ]
    schema = (
        "round_no int, train_rows long, test_rows long, "
        "train_rmse double, test_rmse double, is_best boolean"
    )
    return create_small_df(split.train.sparkSession, rows, schema)


def baseline_scores(examples: DataFrame) -> DataFrame:
    """Return test metrics for three mean baselines: overall, by procedure, by procedure and place.

    Groups with no training examples fall back to the next coarser mean.
    """
    procedure_keys = ["hcpcs_code"]
    procedure_place_keys = ["hcpcs_code", "place_of_service"]
    split_df = train_test_split(examples).select(
        *procedure_place_keys, LABEL, "is_test"
    )
    train_totals = materialize(
        split_df.where(~col("is_test"))
        .groupBy(*procedure_place_keys)
        .agg(F.sum(LABEL).alias("total"), count("*").alias("rows"))
    )
    mean = F.sum("total") / F.sum("rows")

    scored = split_df.where("is_test")
    for name, keys in (
        ("procedure_mean", procedure_keys),
        ("procedure_place_mean", procedure_place_keys),
    ):
        scored = skew_aware_join(
            scored, train_totals.groupBy(*keys).agg(mean.alias(name)), keys, "left"
        )
    models = ["procedure_place_mean", "procedure_mean", "overall_mean"]
    predictions = (
        scored.withColumn("overall_mean", train_totals.select(mean).scalar())
        .withColumns({name: coalesce(*models[i:]) for i, name in enumerate(models)})
        .unpivot(LABEL, models, "model", "prediction")
    )
    return (
        create_small_df(examples.sparkSession, zip(models), "model string")
        .join(regression_metrics(predictions, ["model"]), "model", "left")
        .select("model", zeroifnull("test_rows").alias("test_rows"), *METRICS)
    )
