"""Test helpers for comparing results and inspecting query plans and data files."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimforge.ml import models
from claimforge.schema import INPUT_TABLES
from claimforge.session import settings

# Small models for training workflow tests, where ensemble size is irrelevant.
SMALL_MODELS = {
    "linear_regression": models.linear_regression,
    "random_forest": partial(models.random_forest, trees=3, depth=3),
    "gradient_boosting": partial(models.gradient_boosting, trees=2, depth=2),
}


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job crash."""


def inject_crash(target: object, function_name: str) -> AbstractContextManager:
    """Return a context manager that patches the named function to raise SimulatedCrash."""
    return patch.object(
        target, function_name, side_effect=SimulatedCrash("stopped by the test")
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so rounding errors do not misalign rows."""
    exact_key = [
        (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return [exact_key, [value for value in row if isinstance(value, float)]]


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(collect_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                is_equal = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            else:
                is_equal = a == b
            assert is_equal, f"{a!r} instead of {b!r} in\n{actual_row}\n{expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan without truncated metadata."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by its file scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        scans = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        scans.apply(i).metrics().apply("numOutputRows") for i in range(scans.size())
    )
    return sum(metric.value() for metric in metrics)


@contextmanager
def shuffles_less_than(spark: SparkSession, limit: float) -> Iterator[None]:
    """Assert that the block shuffles fewer than `limit` bytes with auto-broadcast disabled."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    bytes_written = 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            bytes_written += file.stat().st_size
    assert bytes_written < limit, f"{bytes_written} bytes were shuffled"
