"""Training examples and deterministic data splits for payment models."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    lit,
    md5,
    substring,
)

# Feature and label columns, the test set fraction and the shared random seed.
FEATURES = ["total_services", "total_beneficiaries", "avg_submitted_charge"]
LABEL = "avg_medicare_payment"
TEST_SIZE = 0.2
SEED = 42

SPLIT_KEY = ["provider_id", "hcpcs_code"]
_HASH_RANGE = 2**32


class Split(NamedTuple):
    """Train and test sets with their row counts."""

    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int


def training_set(fact_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the keys, features and label of claims with a positive payment."""
    return fact_df.where(col(LABEL) > 0).select(
        *SPLIT_KEY, *FEATURES, LABEL, *extra_columns
    )


def _key_hash(seed: int) -> Column:
    digest = md5(concat_ws("|", lit(str(seed)), *SPLIT_KEY))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")


def train_test_split(
    examples: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add an `is_test` flag based on a hash of provider and procedure.

    Unlike `randomSplit`, the split is stable across repartitioning and task retries, and
    duplicate claims never leak between the train and test sets.
    """
    return examples.withColumn(
        "is_test", _key_hash(seed) < int(test_size * _HASH_RANGE)
    )


def assign_folds(examples: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based `fold` column. With five folds, fold 0 is the default test set."""
    return examples.withColumn(
        "fold", floor(num_folds * _key_hash(seed) / _HASH_RANGE).cast("int")
    )


@contextmanager
def cached_split(examples: DataFrame, seed: int = SEED) -> Iterator[Split]:
    """Yield a train/test split whose features and labels stay cached until the context exits."""
    cached_df = (
        train_test_split(examples, seed=seed)
        .select(*FEATURES, LABEL, "is_test")
        .cache()
    )
    try:
        is_test = col("is_test")
        train_rows, test_rows = cached_df.agg(
            count_if(~is_test), count_if(is_test)
        ).first()
        if not train_rows:
            raise ValueError("there are no training examples")
        yield Split(
            cached_df.where(~is_test), cached_df.where(is_test), train_rows, test_rows
        )
    finally:
        cached_df.unpersist()
