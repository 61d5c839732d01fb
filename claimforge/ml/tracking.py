"""Experiment tracking: run parameters, metrics and model artifacts in a shared directory."""

import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, max_by, struct
from pyspark.sql.types import MapType

from claimforge import storage
from claimforge.ml.comparison import Scores
from claimforge.ml.examples import TEST_SIZE
from claimforge.ml.models import save_model
from claimforge.schema import (
    BIGINT,
    DOUBLE,
    INPUT_TABLES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from claimforge.session import create_small_df

_RUN_SCHEMA = build_schema(
    run_id=BIGINT,
    refresh_id=BIGINT,
    experiment=STRING,
    run_name=STRING,
    params=MapType(STRING, STRING),
    started_at=TIMESTAMP,
    run_status=STRING,
    ended_at=TIMESTAMP,
    model_path=STRING,
    metrics=MapType(STRING, DOUBLE),
)


class Run(NamedTuple):
    """Metadata for a single model training attempt."""

    run_id: int
    refresh_id: int
    experiment: str
    run_name: str
    params: dict[str, str]
    started_at: datetime
    run_status: str = "RUNNING"
    ended_at: datetime | None = None
    model_path: str | None = None
    metrics: Scores | None = None


def new_id() -> int:
    """Return a time-ordered run or refresh ID: the current epoch time in microseconds."""
    return time.time_ns() // 1_000


@dataclass(frozen=True)
class RunStore:
    """Append-only store with one start record and one end record per run.

    If the process dies, no end record is written and the run stays RUNNING.
    """

    spark: SparkSession
    path: str

    def start_run(
        self,
        experiment: str,
        refresh_id: int,
        name: str,
        params: Mapping[str, object] | None = None,
    ) -> Run:
        """Create a run and log it as RUNNING."""
        params = {"model": name, "test_size": TEST_SIZE, **(params or {})}
        serialized_params = {key: str(value) for key, value in params.items()}
        run = Run(
            new_id(), refresh_id, experiment, name, serialized_params, datetime.now(UTC)
        )
        self._append(run)
        return run

    def log_run(self, run: Run, metrics: Scores, model: PipelineModel | None) -> None:
        """Save the model (if provided) under the run name, then log the run as FINISHED."""
        if model is not None:
            path = storage.qualify_path(
                self.spark, f"{self.path}/models/{run.run_id}/{run.run_name}"
            )
            save_model(model, path)
            run = run._replace(model_path=path)
        self._close(run._replace(metrics=metrics), "FINISHED")

    def fail_run(self, run: Run) -> None:
        """Log a run as FAILED."""
        self._close(run, "FAILED")

    def _close(self, run: Run, status: str) -> None:
        self._append(run._replace(run_status=status, ended_at=datetime.now(UTC)))

    def _append(self, run: Run) -> None:
        record_dir = f"{self.path}/runs/{run.run_id}/{run.run_status.lower()}"
        create_small_df(self.spark, [run], _RUN_SCHEMA).write.parquet(record_dir)

    def records(self) -> DataFrame:
        """Return the latest record for each run, with `params` and `metrics` as map columns."""
        if not storage.exists(self.spark, f"{self.path}/runs"):
            return create_small_df(self.spark, [], _RUN_SCHEMA)
        all_records = self.spark.read.schema(_RUN_SCHEMA).parquet(
            f"{self.path}/runs", recursiveFileLookup=True
        )
        latest_record = max_by(struct(*_RUN_SCHEMA.names), isnotnull("ended_at"))
        return (
            all_records.groupBy("run_id")
            .agg(latest_record.alias("last"))
            .select("last.*")
        )

    def runs(self) -> DataFrame:
        """Return the runs using the `model_runs` table schema."""
        runs = self.records().withColumn(
            "test_size", col("params")["test_size"].cast("double")
        )
        return runs.select(*INPUT_TABLES["model_runs"].names)

    def metrics(self) -> DataFrame:
        """Return the metrics using the `run_metrics` table schema."""
        return self.records().select(
            "run_id",
            explode("metrics").alias("metric_name", "metric_value"),
            col("ended_at").alias("logged_at"),
        )
