"""Exact order statistics for groups of any size, computed without a full sort.

Spark's exact `percentile` collects all of a group's values in one task. This module instead uses a
per-group histogram to locate the bins containing the target ranks, then refines only those bins
until they are small enough to enumerate. Histograms are partially aggregated before the shuffle.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    floor,
    lit,
    log1p,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from claimforge.operators.skew import skew_aware_join, get_min_rows_per_salt
from claimforge.storage import materialize

BINS_PER_LOG_UNIT = 8
BINS_PER_SPLIT = 1024

RankFunction = Callable[[Column], Column]


def nearest_rank(numerator: int, denominator: int) -> RankFunction:
    """Return the rank function ``ceil(n * numerator / denominator)``, using integer arithmetic."""
    return lambda n: call_function(
        "div", n * numerator + (denominator - 1), lit(denominator)
    )


def values_at_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return each group's `value_count` and its values at the given ascending ranks.

    Each rank is 1-based and a function of the group's count. Nulls are ignored, and all
    other values must be finite.
    """
    contains_rank = {
        name: (rank_fn(col("value_count")) - col("_before")).between(1, col("_rows"))
        for name, rank_fn in ranks.items()
    }
    is_target_bin = reduce(or_, contains_rank.values())
    value = col("_number")
    low = col("_low")
    high = col("_high")
    needs_split = (col("_rows") > get_min_rows_per_salt(df)) & (low < high)

    df = df.dropna(subset=value_col).select(
        *group_by, col(value_col).cast("double").alias("_number")
    )
    bin_keys = list(group_by)
    bin_index = signum(value) * ceil(log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    for depth in itertools.count():
        bin_keys.append(f"_cell_{depth}")
        df = df.withColumn(bin_keys[-1], bin_index.cast("int"))
        bins_df = materialize(_histogram(df, bin_keys).where(is_target_bin))
        df = skew_aware_join(
            df.select(*bin_keys, value), bins_df, bin_keys, nulls_match=True
        )
        if bins_df.where(needs_split).isEmpty():
            break
        bin_index = floor(try_divide(value - low, high - low) * BINS_PER_SPLIT)

    return (
        _histogram(df, [*bin_keys, "_number"])
        .where(is_target_bin)
        .groupBy(*group_by, "value_count")
        .agg(
            *(
                F.max(when(condition, value)).alias(name)
                for name, condition in contains_rank.items()
            )
        )
    )


def _histogram(df: DataFrame, bin_keys: Sequence[str]) -> DataFrame:
    """Return each bin's row count, value range and number of preceding values in its group.

    The last column of `bin_keys` identifies the bin within its parent. Below the first level, input
    rows already have their group's `value_count` and their parent bin's `_before`.
    """
    inherited_cols = [name for name in ("value_count", "_before") if name in df.columns]
    bins_df = df.groupBy(*bin_keys, *inherited_cols).agg(
        count("*").alias("_rows"),
        F.min("_number").alias("_low"),
        F.max("_number").alias("_high"),
    )
    window = Window.partitionBy(*bin_keys[:-1]).orderBy(bin_keys[-1])
    if not inherited_cols:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        bins_df = bins_df.withColumns(
            {"value_count": F.sum("_rows").over(full_window), "_before": lit(0)}
        )
    preceding_count = F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return bins_df.withColumn("_before", col("_before") + zeroifnull(preceding_count))


def interpolated_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `value_count` and exact quantiles, using linear interpolation."""
    ranks: dict[str, RankFunction] = {}
    for name, probability in probabilities.items():
        ranks[f"{name}_below"] = lambda n, p=probability: floor((n - 1) * p) + 1
        ranks[f"{name}_above"] = lambda n, p=probability: ceil((n - 1) * p) + 1

    def interpolate(name: str) -> Column:
        position = (col("value_count") - 1) * probabilities[name]
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        return (lower + (position - floor(position)) * (upper - lower)).alias(name)

    bounds_df = values_at_ranks(df, group_by, value_col, ranks)
    return bounds_df.select(*group_by, "value_count", *map(interpolate, probabilities))
