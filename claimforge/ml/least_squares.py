"""Grouped ordinary least squares (OLS) regression.

A single aggregation computes each group's means and covariances, and the normal equations are
solved with column expressions. A group's rows never need to be collected in one place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    covar_pop,
    explode,
    least,
    lit,
    var_pop,
    when,
    zeroifnull,
)

from claimforge.ml.examples import FEATURES, LABEL, assign_folds, train_test_split
from claimforge.ml.metrics import METRICS, regression_metrics
from claimforge.operators.skew import equi_join, skew_aware_join
from claimforge.session import materialize_small_df
from claimforge.storage import materialize

SLOPES = ["coef_services", "coef_beneficiaries", "coef_charge"]

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
MIN_RESIDUAL_VARIANCE = 1e-12


def fit_per_group(examples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit OLS per group and return `train_rows`, `intercept`, the slopes and `is_unique`.

    `is_unique` is false if any feature is constant or collinear. Such features get a slope of 0.
    """
    variables = [*FEATURES, LABEL]
    feature_indices = range(len(FEATURES))
    label_idx = len(FEATURES)
    cov_names = {
        (i, j): f"cov_{i}_{j}" for i in feature_indices for j in range(i, label_idx + 1)
    }
    cov = {pair: col(name) for pair, name in cov_names.items()}
    fits = examples.groupBy(*group_cols).agg(
        count("*").alias("train_rows"),
        *(when(F.min(x) < F.max(x), var_pop(x)).alias(f"var_{x}") for x in FEATURES),
        *(avg(x).alias(f"mean_{x}") for x in variables),
        *(
            covar_pop(variables[i], variables[j]).alias(name)
            for (i, j), name in cov_names.items()
        ),
    )

    # Solve by Gaussian elimination followed by back substitution.
    inverse_pivots = [col(f"inverse_{k}") for k in feature_indices]
    for k in feature_indices:
        is_independent = cov[k, k] > MIN_RESIDUAL_VARIANCE * col(f"var_{FEATURES[k]}")
        reduced_cov = {
            name: cov[i, j] - cov[k, i] * cov[k, j] * inverse_pivots[k]
            for (i, j), name in cov_names.items()
            if i > k
        }
        fits = fits.withColumn(
            f"inverse_{k}", when(is_independent, 1 / cov[k, k]).otherwise(0.0)
        )
        fits = fits.withColumns(reduced_cov)
    for k in reversed(feature_indices):
        solved_terms = sum(cov[k, j] * col(SLOPES[j]) for j in feature_indices[k + 1 :])
        fits = fits.withColumn(
            SLOPES[k], (cov[k, label_idx] - solved_terms) * inverse_pivots[k]
        )

    mean_offset = sum(
        col(slope) * col(f"mean_{x}") for slope, x in zip(SLOPES, FEATURES)
    )
    intercept = (col(f"mean_{LABEL}") - mean_offset).alias("intercept")
    is_unique = (least(*inverse_pivots) > 0).alias("is_unique")
    return fits.select(*group_cols, "train_rows", intercept, *SLOPES, is_unique)


def score_per_group(
    examples: DataFrame, fits: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute regression metrics for each group's model on that group's examples."""
    terms = (col(slope) * col(name) for slope, name in zip(SLOPES, FEATURES))
    joined = skew_aware_join(
        examples.select(*group_cols, *FEATURES, LABEL),
        fits,
        group_cols,
        nulls_match=True,
    )
    prediction = sum(terms, col("intercept"))
    return regression_metrics(joined.withColumn("prediction", prediction), group_cols)


def fit_and_evaluate_per_group(
    examples: DataFrame, group_cols: Sequence[str], min_rows: int = 30
) -> DataFrame:
    """Return OLS coefficients and test `rmse` for groups with at least `min_rows` training rows.

    Both are null when the solution is not unique, since the coefficients would be meaningless.
    """
    split = train_test_split(examples)
    fits = fit_per_group(split.where(~col("is_test")), group_cols)
    fits = materialize(fits.where(col("train_rows") >= min_rows))
    scores = score_per_group(split.where("is_test"), fits, group_cols)
    test_rows = zeroifnull("test_rows").alias("test_rows")
    result_cols = (
        when(col("is_unique"), col(name)).alias(name)
        for name in ("intercept", *SLOPES, "rmse")
    )
    return equi_join(fits, scores, group_cols, "left").select(
        *group_cols, "train_rows", test_rows, *result_cols
    )


def cross_validate(examples: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation of the linear model in two passes and return per-fold metrics."""
    with_folds = assign_folds(examples, num_folds)
    other_folds = explode(array_remove(lit(list(range(num_folds))), col("fold")))
    fits = materialize_small_df(
        fit_per_group(with_folds.withColumn("fold", other_folds), ["fold"])
    )
    scores = score_per_group(with_folds, fits, ["fold"])
    return scores.join(fits, "fold").select("fold", "train_rows", "test_rows", *METRICS)
