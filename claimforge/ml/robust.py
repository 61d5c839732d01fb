"""Linear payment model trained with Huber loss and a fixed dollar threshold.

MLlib's Huber regression also estimates the threshold, so this module minimizes the loss with damped
Newton steps instead. Each step is one Spark aggregation that collects only sums up to 4x4 in size.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    when,
)

from claimforge.ml.examples import FEATURES, LABEL, Split
from claimforge.ml.least_squares import SLOPES
from claimforge.ml.metrics import regression_metrics

HUBER_THRESHOLD = 25.0
MAX_ITERATIONS = 500
TOLERANCE = 1e-8

# Curvature weights for outliers, whose loss is linear. A factor of 1 gives the iteratively
# reweighted least squares (IRLS) step, which never increases the loss; near 0 gives a Newton step.
DAMPING_FACTORS = (1.0, 0.2, 0.02, 1e-4)

_NUM_COEFFICIENTS = len(FEATURES) + 1
_UPPER_TRIANGLE_INDICES = list(
    combinations_with_replacement(range(_NUM_COEFFICIENTS), 2)
)


class _SolverState(NamedTuple):
    """Coefficients with their mean loss, negative gradient, and inlier and outlier curvature."""

    weights: np.ndarray
    loss: float
    descent: np.ndarray
    inner_curvature: np.ndarray
    outer_curvature: np.ndarray

    def steps(self) -> list[np.ndarray]:
        hessians = (
            self.inner_curvature + d * self.outer_curvature for d in DAMPING_FACTORS
        )
        return [
            self.weights + np.linalg.lstsq(hessian, self.descent)[0]
            for hessian in hessians
        ]


def _build_symmetric_matrix(upper: list[float]) -> np.ndarray:
    matrix = np.zeros((_NUM_COEFFICIENTS, _NUM_COEFFICIENTS))
    for (i, j), value in zip(_UPPER_TRIANGLE_INDICES, upper):
        matrix[i, j] = matrix[j, i] = value
    return matrix


def _loss_aggregates(threshold: float) -> list[Column]:
    """Build the aggregates for a `_SolverState` from columns `x0` to `x3` and `residual`."""
    x = [col(f"x{i}") for i in range(_NUM_COEFFICIENTS)]
    residual = col("residual")
    abs_error = F.abs(residual)
    is_inlier = abs_error <= threshold
    loss = when(is_inlier, abs_error * abs_error / 2).otherwise(
        threshold * (abs_error - threshold / 2)
    )
    clipped_residual = greatest(lit(-threshold), least(lit(threshold), residual))
    inlier_weight = is_inlier.cast("double")
    outlier_weight = when(is_inlier, 0.0).otherwise(threshold / abs_error)

    def mean_array(exprs: list[Column]) -> Column:
        return array(*(F.sum(expr) / count("*") for expr in exprs))

    return [
        avg(loss).alias("loss"),
        mean_array([clipped_residual * feature for feature in x]).alias("descent"),
        mean_array(
            [inlier_weight * x[i] * x[j] for i, j in _UPPER_TRIANGLE_INDICES]
        ).alias("inner"),
        mean_array(
            [outlier_weight * x[i] * x[j] for i, j in _UPPER_TRIANGLE_INDICES]
        ).alias("outer"),
    ]


def _select_best_candidate(
    design_matrix: DataFrame, candidates: list[np.ndarray], agg_exprs: list[Column]
) -> _SolverState:
    """Evaluate candidate coefficients in one pass and return the state with the lowest loss."""
    prediction = sum(col("weights")[i] * col(f"x{i}") for i in range(_NUM_COEFFICIENTS))
    exploded_candidates = posexplode(lit([weights.tolist() for weights in candidates]))
    results = (
        design_matrix.select("*", exploded_candidates.alias("candidate", "weights"))
        .withColumn("residual", col(LABEL) - prediction)
        .groupBy("candidate")
        .agg(*agg_exprs)
        .collect()
    )
    best = min(results, key=lambda row: (row.loss, row.candidate))
    curvatures = map(_build_symmetric_matrix, (best.inner, best.outer))
    return _SolverState(
        candidates[best.candidate], best.loss, np.array(best.descent), *curvatures
    )


def fit_huber(
    train: DataFrame, threshold: float = HUBER_THRESHOLD
) -> tuple[list[float], float]:
    """Minimize the mean Huber loss and return `([intercept, *slopes], loss)`."""
    means, stddevs, median_label = train.agg(
        array(*map(avg, FEATURES)),
        array(
            *(when(F.min(x) < F.max(x), stddev_pop(x)).otherwise(1.0) for x in FEATURES)
        ),
        percentile_approx(LABEL, 0.5, 100),
    ).first()
    scaled = (
        (col(x) - mean) / stddev for x, mean, stddev in zip(FEATURES, means, stddevs)
    )
    design_matrix = train.select(
        LABEL, *(x.alias(f"x{i}") for i, x in enumerate([lit(1.0), *scaled]))
    )

    agg_exprs = _loss_aggregates(threshold)
    state = _select_best_candidate(
        design_matrix, [median_label * np.eye(_NUM_COEFFICIENTS)[0]], agg_exprs
    )
    for _ in range(MAX_ITERATIONS):
        prev_state = state
        state = _select_best_candidate(design_matrix, state.steps(), agg_exprs)
        if prev_state.loss - state.loss <= TOLERANCE * state.loss:
            slopes = state.weights[1:] / stddevs
            return [
                float(state.weights[0] - slopes @ means),
                *slopes.tolist(),
            ], state.loss
    raise ArithmeticError(f"the Huber fit did not settle in {MAX_ITERATIONS} steps")


def summarize_robust_model(
    split: Split, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit the Huber model and return one row with its coefficients, training loss and test MAE."""
    (intercept, *slopes), loss = fit_huber(split.train, threshold)
    prediction = intercept + sum(
        slope * col(name) for slope, name in zip(slopes, FEATURES)
    )
    return regression_metrics(split.test.withColumn("prediction", prediction)).select(
        lit(intercept).alias("intercept"),
        *(lit(slope).alias(name) for slope, name in zip(slopes, SLOPES)),
        lit(split.train_rows).cast("long").alias("train_rows"),
        lit(loss).alias("mean_loss"),
        col("mae").alias("test_mae"),
    )
