"""Shared helpers for multi-step operators: materialized intermediates and balanced windows."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, lit, lpad, transform, unhex, xxhash64

from claimforge.operators.ordered import OrderedGroups
from claimforge.operators.skew import get_max_salt_buckets, get_min_rows_per_salt
from claimforge.session import settings
from claimforge.storage import (
    max_numeric_name,
    materialize,
    read_metadata_file,
    working_folder,
    write_note,
)

Store = Callable[[DataFrame], DataFrame]

MIN_SLICE_ROWS = 100
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` to shared storage and clean up the shuffle files used to compute them."""
    with settings(rows.sparkSession, _RELEASE_SHUFFLES):
        return materialize(rows, path)


def load_or_materialize(
    spark: SparkSession, folder: str, origin: str, make: Callable[[], DataFrame]
) -> DataFrame:
    """Load the checkpoint for `origin` from `folder`, or compute it with `make` and save it.

    Each attempt writes to a new numbered subfolder, so nothing is overwritten. ``finished.json``
    records the completed attempt. Raises ValueError if the checkpoint has a different origin.
    """
    metadata_path = f"{folder}/finished.json"
    metadata = read_metadata_file(spark, metadata_path)
    if metadata is None:
        attempt = max_numeric_name(spark, folder) + 1
        rows = stored(make(), f"{folder}/{attempt}")
        write_note(
            spark,
            metadata_path,
            {"origin": origin, "attempt": attempt, "rows": rows.count()},
        )
        return rows
    if metadata["origin"] != origin:
        raise ValueError(
            f"{folder} was made from {metadata['origin']}, not from {origin}"
        )
    return spark.read.parquet(f"{folder}/{metadata['attempt']}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` that materializes temporary tables scoped to this context."""
    with working_folder(spark) as folder:
        table_ids = itertools.count()
        yield lambda rows: stored(rows, f"{folder}/{next(table_ids)}")


def compute_slice_size(rows: DataFrame) -> int:
    """Return a slice size for materialized `rows` that is a small fraction of a task's rows."""
    min_size = min(MIN_SLICE_ROWS, get_min_rows_per_salt(rows))
    return max(min_size, rows.count() // get_max_salt_buckets(rows))


def build_balanced_groups(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Build ordered groups from materialized `rows`, splitting any that exceed the slice size."""
    return OrderedGroups.of(rows, group_cols, order_cols, compute_slice_size(rows))


def hash128(value: Column) -> Column:
    """Compute a 128-bit hash, making collisions negligible even for trillions of values."""
    halves = (lpad(F.hex(xxhash64(lit(seed), value)), 16, "0") for seed in (1, 2))
    return unhex(concat(*halves))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
