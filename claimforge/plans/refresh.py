"""The full refresh pipeline: ingest, transform, load and train, resumable after a failure.

Scheduling is handled externally. Each completed step writes a checkpoint file with its row counts
under ``refreshes/<id>``. Resuming an incomplete refresh skips the steps that have a checkpoint.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from claimforge import storage
from claimforge.ml.comparison import FitFunction
from claimforge.ml.models import PAYMENT_MODELS
from claimforge.ml.tracking import RunStore
from claimforge.plans import steps
from claimforge.session import create_small_df
from claimforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Counts = dict[str, int]


@dataclass(frozen=True)
class Refresh:
    """A pipeline that reads `source`, writes its outputs under `root` and loads `database`.

    Existing data is never overwritten by an empty source. With `require_complete`, it is also
    never overwritten by a source that may be incomplete.
    """

    spark: SparkSession
    source: steps.Source
    root: str
    database: str = "claims"
    experiment: str = steps.DEFAULT_EXPERIMENT
    retry_delay_seconds: float = 300.0
    models: Mapping[str, FitFunction] = field(default_factory=PAYMENT_MODELS.copy)
    require_complete: bool = False

    @property
    def warehouse(self) -> Warehouse:
        """The target warehouse for the star schema tables."""
        return Warehouse(self.spark, self.database, f"{self.root}/warehouse")

    @property
    def run_store(self) -> RunStore:
        """The tracking store for training runs and models, shared by all refreshes."""
        return RunStore(self.spark, f"{self.root}/tracking")

    def run(self, start_over: bool = False) -> DataFrame:
        """Resume an incomplete refresh or start a new one. Return the `row_count` of each output.

        Set `start_over` to abandon an incomplete refresh that ingested bad data.
        """
        refresh_id = self._open_refresh(start_over)
        pipeline_steps = {
            "ingest": self._ingest,
            "transform": self._transform,
            "load": self._load,
            "train": lambda: self._train(refresh_id),
        }
        counts: Counts = {}
        for name, step in pipeline_steps.items():
            checkpoint_path = self._note(refresh_id, name)
            if not storage.exists(self.spark, checkpoint_path):
                step_counts = steps.run_with_retry(name, step, self.retry_delay_seconds)
                storage.write_note(self.spark, checkpoint_path, step_counts)
            counts |= storage.read_metadata_file(self.spark, checkpoint_path)
            log.info("refresh %d: %s is done", refresh_id, name)
        return create_small_df(
            self.spark, counts.items(), "output_name string, row_count long"
        )

    def _note(self, refresh_id: int, step: str) -> str:
        return f"{self.root}/refreshes/{refresh_id}/{step}.json"

    def _open_refresh(self, start_over: bool) -> int:
        last_id = storage.max_numeric_name(self.spark, f"{self.root}/refreshes")
        if (
            last_id
            and not start_over
            and not storage.exists(self.spark, self._note(last_id, "train"))
        ):
            return last_id
        storage.write_note(self.spark, self._note(last_id + 1, "opened"), True)
        return last_id + 1

    def _ingest(self) -> Counts:
        raw_dir = f"{self.root}/raw"
        has_data = storage.exists(self.spark, raw_dir)
        ingested_count = steps.ingest(
            self.spark, self.source, raw_dir, self.require_complete, has_data
        )
        return {"raw_records": ingested_count}

    def _transform(self) -> Counts:
        zone_dirs = (f"{self.root}/{zone}" for zone in steps.ZONES)
        return {
            steps.WIDE_TABLE: steps.transform(
                self.spark, *zone_dirs, plain_numerals=True
            ).count()
        }

    def _load(self) -> Counts:
        report_df = steps.load(f"{self.root}/curated", self.warehouse)
        return dict(report_df.select("table_name", "row_count").collect())

    def _train(self, refresh_id: int) -> Counts:
        fact_df = self.warehouse.star().fact_claims
        runs = steps.train(
            fact_df, self.run_store, self.experiment, refresh_id, self.models
        ).collect()
        return {
            "train_examples": runs[0].train_rows,
            "test_examples": runs[0].test_rows,
            "model_runs": len(runs),
        }
