"""Many-to-one joins that handle data skew by broadcasting or by salting hot keys."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import IntegerType

from claimforge.schema import project_schema
from claimforge.session import parallelism, create_small_df
from claimforge.storage import materialize

MIN_ROWS_PER_SALT_CONF = "spark.claimforge.minPieceRows"
DEFAULT_ROWS_PER_SALT = 20_000
SALT_BUCKETS_PER_TASK = 4
SAMPLED_ROWS_PER_SALT = 50


class HotKeys(NamedTuple):
    """Keys with too many rows for a single task.

    `table` has the key columns and `_pieces`, the number of salt buckets of `piece_rows` rows that
    each key needs. Its row count is bounded by the session's parallelism, regardless of data size.
    """

    table: DataFrame
    piece_rows: float


def get_min_rows_per_salt(df: DataFrame) -> int:
    """Return the row count at or below which a group is not worth splitting."""
    return int(
        df.sparkSession.conf.get(MIN_ROWS_PER_SALT_CONF, str(DEFAULT_ROWS_PER_SALT))
    )


def get_max_salt_buckets(df: DataFrame) -> int:
    """Return the number of equal-sized buckets needed to balance a shuffle across all tasks."""
    return SALT_BUCKETS_PER_TASK * parallelism(df.sparkSession)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], floor: int | None = None
) -> HotKeys | None:
    """Estimate from a sample which keys need more than one salt bucket.

    `floor` is the minimum bucket size in rows and defaults to the session config. The
    estimate only affects how work is distributed, never the results.
    """
    floor = floor or get_min_rows_per_salt(df)
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / floor)
    sample_df = df.select(*keys).sample(fraction, seed=1)
    sizes_df = sample_df.groupBy(*keys).agg((count("*") / fraction).alias("_size"))
    bucket_size = sizes_df.select(
        greatest(F.sum("_size") / get_max_salt_buckets(df), lit(floor))
    ).scalar()
    hot_keys = (
        sizes_df.withColumn("_piece", bucket_size)
        .where(col("_size") > col("_piece"))
        .collect()
    )
    if not hot_keys:
        return None
    bucket_counts = [
        (*key, math.ceil(size / rows_per_bucket))
        for *key, size, rows_per_bucket in hot_keys
    ]
    schema = project_schema(df.schema, keys).add("_pieces", IntegerType())
    return HotKeys(
        create_small_df(df.sparkSession, bucket_counts, schema), hot_keys[0]["_piece"]
    )


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = True,
) -> DataFrame:
    """Equi-join on `keys`, keeping the key columns of `left_df`. Null-safe by default."""
    aliases = {key: f"_other_{key}" for key in keys}
    key_pairs = [(col(key), col(alias)) for key, alias in aliases.items()]
    condition = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` for accurate size statistics, unless it can already be broadcast.

    Use this on aggregates that are likely small, as Spark estimates an aggregate to be as large as
    its input. Knowing the actual size can enable a broadcast join and avoid a shuffle.
    """
    return df if fits_broadcast(df) else materialize(df)


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a large `left_df` to a `right_df` with few rows per key (inner, left, semi or anti).

    `right_df` is broadcast if it is small enough. Otherwise both sides are shuffled: hot keys are
    salted on the left, and only their matching right rows are replicated to each salt bucket.
    If `left_df` is expensive to compute, pass a plain scan with the same keys as `sample_from`
    for hot key detection.

    With `nulls_match`, the join never reuses the partitioning of an aggregated table, so Spark
    can still split skewed keys that sampling missed.
    """
    if fits_broadcast(right_df):
        return equi_join(left_df, broadcast(right_df), keys, how, nulls_match)
    hot_keys = find_hot_keys(left_df if sample_from is None else sample_from, keys)
    if hot_keys is None:
        return equi_join(left_df, right_df, keys, how, nulls_match)

    bucket_count = coalesce("_pieces", lit(1))
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    left_salt = spark_partition_id() % bucket_count
    right_salt = explode(sequence(lit(0), bucket_count - 1))
    salted_left_df, salted_right_df = (
        equi_join(df, broadcast(hot_keys.table), keys, "left")
        .withColumn("_salt", salt)
        .drop("_pieces")
        for df, salt in ((left_df, left_salt), (right_df, right_salt))
    )
    return equi_join(
        salted_left_df, salted_right_df, [*keys, "_salt"], how, nulls_match
    ).drop("_salt")
