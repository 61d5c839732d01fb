"""Scalable training data preparation for regression trees.

Trees only compare features with bin edges. Under squared loss, examples with identical bins (a
cell) are equivalent to a single example with their mean label, weighted by their count. The cost
of boosting's hundreds of passes over the cells is therefore independent of the number of examples.
A random forest samples individual examples, so it needs the full dataset; each tree's bootstrap
sample is then aggregated into its own cells.
"""

import math
from collections.abc import Callable
from functools import cache
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from claimforge.ml.examples import FEATURES, LABEL
from claimforge.storage import checkpoint_df, materialize, create_scratch_dir

Value = TypeVar("Value")

# Candidate split points: evenly spaced quantiles, increasingly fine in the long upper tail.
EDGE_QUANTILES = [k / 32 for k in range(1, 30)] + [
    1 - 2 ** (-k / 2) for k in range(8, 21)
]

# Bin edges come from a log-scale histogram with a relative bucket width of 0.1%.
STEPS_PER_LOG_UNIT = 1_000

# Partitioning of random forest input. Exact duplicates are shuffled in capped bundles to avoid skew.
MIN_FOREST_TASKS = 8
EXAMPLES_PER_TASK = 500_000
COPIES_PER_BUNDLE = 10_000

# Large cells are split for sampling into hash buckets (`lot`) of roughly this many examples.
EXAMPLES_PER_LOT = 10_000

BIN_COLUMNS = [f"{feature}_bin" for feature in FEATURES]
WEIGHT_COLUMN = "example_count"


def _compute_bin_edges(train: DataFrame) -> list[list[float]]:
    """Compute each feature's bin edges. Unlike a quantile sketch, this is partition-independent."""
    edges_by_feature = dict(
        train.unpivot([], FEATURES, "feature", "value")
        .groupBy("feature", floor(asinh("value") * STEPS_PER_LOG_UNIT))
        .agg(F.min("value").alias("least"), count("*").alias("rows"))
        .groupBy("feature")
        .agg(percentile("least", EDGE_QUANTILES, col("rows")))
        .collect()
    )
    return [
        [-math.inf, *sorted(set(edges_by_feature[feature])), math.inf]
        for feature in FEATURES
    ]


def _bootstrap_cells(buckets: DataFrame, trees: int, seed: int) -> DataFrame:
    """Draw a Poisson bootstrap sample for each `tree` and bucket.

    Each row has the `BIN_COLUMNS`, the sample size in `WEIGHT_COLUMN` and the label sum in `total`.
    As in MLlib, the number of times a tree samples an example is Poisson with mean 1, so the sum
    over n duplicates is Poisson with mean n. Samples depend only on the seed and the data values.
    """

    def sample_batches(batches):
        for batch in batches:
            weights, label_sums = np.zeros((2, batch.num_rows, trees))
            keys = zip(*(batch[name].to_pylist() for name in (*BIN_COLUMNS, "lot")))
            for i, (key, examples) in enumerate(zip(keys, batch["examples"])):
                labels, counts = (
                    column.to_numpy() for column in examples.values.flatten()
                )
                rng = np.random.default_rng([seed % 2**64, *key])
                sample_counts = rng.poisson(counts, (trees, len(counts)))
                weights[i], label_sums[i] = sample_counts.sum(axis=1), (
                    sample_counts * labels
                ).sum(axis=1)
            yield pa.record_batch(
                {
                    "tree": np.tile(np.arange(trees, dtype=np.int32), batch.num_rows),
                    **{
                        name: batch[name].to_numpy().repeat(trees)
                        for name in BIN_COLUMNS
                    },
                    WEIGHT_COLUMN: weights.ravel(),
                    "total": label_sums.ravel(),
                }
            )

    int_fields = ", ".join(f"{name} int" for name in ("tree", *BIN_COLUMNS))
    samples = buckets.mapInArrow(
        sample_batches, f"{int_fields}, {WEIGHT_COLUMN} double, total double"
    )
    return samples.where(col(WEIGHT_COLUMN) > 0)


def _memoize(func: Callable[..., Value]) -> Callable[..., Value]:
    """Memoize `func` so that it runs once per set of arguments, even across concurrent threads."""
    lock, cached_func = Lock(), cache(func)

    def wrapper(*args) -> Value:
        with lock:
            return cached_func(*args)

    return wrapper


class TrainingData:
    """Training `examples` and derived tree inputs, computed once and shared across models.

    - `binner()` returns the `Bucketizer` stage for the features.
    - `cells()` returns the mean label and `WEIGHT_COLUMN` per combination of `BIN_COLUMNS`.
    - `binned()` returns the `BIN_COLUMNS` and label of every example. Bootstrap sampling depends
      on row order and partitioning, so both are determined by the data values alone.
    - `bootstraps(trees, seed)` returns each tree's bootstrap sample, aggregated into cells.
    - `count()` returns the number of examples.
    """

    def __init__(self, examples: DataFrame):
        self.examples = examples
        self.binner = _memoize(self._make_binner)
        self.cells = _memoize(self._make_cells)
        self.binned = _memoize(self._make_binned)
        self.bootstraps = _memoize(self._make_bootstraps)
        self.count = _memoize(examples.count)

    @classmethod
    def of(cls, train: "DataFrame | TrainingData") -> "TrainingData":
        """Wrap a DataFrame in `TrainingData`, or return an existing instance unchanged."""
        return train if isinstance(train, cls) else cls(train)

    def _make_binner(self) -> Bucketizer:
        edges = _compute_bin_edges(self.examples)
        return Bucketizer(inputCols=FEATURES, outputCols=BIN_COLUMNS, splitsArray=edges)

    def _with_bins(self) -> DataFrame:
        # Drop Bucketizer's categorical metadata, which would make the trees ignore bin order.
        ordered_bins = (col(name).cast("int").alias(name) for name in BIN_COLUMNS)
        return self.binner().transform(self.examples).select(*ordered_bins, LABEL)

    def _make_cells(self) -> DataFrame:
        by_cell = self._with_bins().groupBy(*BIN_COLUMNS)
        return materialize(
            by_cell.agg(avg(LABEL).alias(LABEL), count("*").alias(WEIGHT_COLUMN))
        )

    def _make_binned(self) -> DataFrame:
        remaining_counts = sequence(col("count"), lit(1), lit(-COPIES_PER_BUNDLE))
        copy_indices = sequence(lit(1), least("left", lit(COPIES_PER_BUNDLE)))
        return checkpoint_df(
            self._with_bins()
            .groupBy(*BIN_COLUMNS, LABEL)
            .count()
            .withColumn("left", explode(remaining_counts))
            .repartition(self._forest_tasks(), *BIN_COLUMNS, LABEL, "left")
            .sortWithinPartitions(*BIN_COLUMNS, LABEL)
            .withColumn("copy", explode(copy_indices))
            .select(*BIN_COLUMNS, LABEL)
        )

    def _make_bootstraps(self, trees: int, seed: int) -> list[DataFrame]:
        spark = self.examples.sparkSession
        bucket_counts = self.cells().select(
            *BIN_COLUMNS, ceil(col(WEIGHT_COLUMN) / EXAMPLES_PER_LOT).alias("lots")
        )
        buckets = (
            self._with_bins()
            .groupBy(*BIN_COLUMNS, LABEL)
            .count()
            .join(broadcast(bucket_counts), BIN_COLUMNS)
            .withColumn("lot", pmod(xxhash64(LABEL), col("lots")))
            .repartition(self._forest_tasks(), *BIN_COLUMNS, "lot")
            .groupBy(*BIN_COLUMNS, "lot")
            .agg(sort_array(collect_list(struct(LABEL, "count"))).alias("examples"))
        )
        samples = (
            _bootstrap_cells(buckets, trees, seed)
            .repartition(trees, "tree")
            .groupBy("tree", *BIN_COLUMNS)
            .agg(
                (F.sum("total") / F.sum(WEIGHT_COLUMN)).alias(LABEL),
                F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
            )
            .sortWithinPartitions("tree", *BIN_COLUMNS)
        )
        path = f"{create_scratch_dir(spark, 'table')}/rows"
        samples.write.parquet(path, partitionBy="tree")
        reader = spark.read.schema(samples.drop("tree").schema)
        return [reader.parquet(f"{path}/tree={tree}") for tree in range(trees)]

    def _forest_tasks(self) -> int:
        return max(MIN_FOREST_TASKS, math.ceil(self.count() / EXAMPLES_PER_TASK))
