"""Top-k queries. Each task keeps only its local top k rows, which avoids a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def _ranking_order(measure: str, tie_breaker: str) -> list[Column]:
    return [desc_nulls_last(measure), asc_nulls_last(tie_breaker)]


def top(df: DataFrame, measure: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the top `k` rows in descending order of `measure`, with nulls last."""
    return df.orderBy(*_ranking_order(measure, tie_breaker)).limit(k)


def top_k_with_rank(
    df: DataFrame, measure: str, tie_breaker: str, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or grouped by `per`, with a 1-based `rank_no`.

    Spark optimizes the rank filter into a per-group limit before and after the shuffle.
    """
    if not per:
        df = top(df, measure, tie_breaker, k)
    window = Window.partitionBy(*per).orderBy(*_ranking_order(measure, tie_breaker))
    return df.withColumn("rank_no", row_number().over(window)).where(
        col("rank_no") <= k
    )
