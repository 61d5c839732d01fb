"""Regression metrics as aggregates, so that many models or groups are scored in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from claimforge.ml.examples import LABEL

METRICS = ["r2", "rmse", "mae"]


def regression_metrics(
    scored: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """The `test_rows`, `r2`, `rmse`, `mae` and `bias` of `prediction`, overall or per group.

    `r2` compares with the mean of the scored labels, and is null if they are all equal.
    """
    error = col("prediction") - col(label)
    mean_square = avg(error * error)
    r2 = when(F.min(label) < F.max(label), 1 - try_divide(mean_square, var_pop(label)))
    return scored.groupBy(*by).agg(
        count("*").alias("test_rows"),
        r2.alias("r2"),
        sqrt(mean_square).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("bias"),
    )
