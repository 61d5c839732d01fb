"""Snapshot storage for a small table that stays readable through repeated full overwrites."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimforge import storage
from claimforge.sources.parquet import read_parquet_or_empty, parquet_sink

# A snapshot is retained for readers until this many newer ones have been published.
MAX_RETAINED_SNAPSHOTS = 4


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots stored in rotating directories under `path`, each published by a marker file."""

    spark: SparkSession
    path: str
    schema: StructType

    def count(self) -> int:
        """Return the number of snapshots published so far."""
        return storage.max_numeric_name(self.spark, f"{self.path}/_published")

    def read(self) -> DataFrame:
        """Read the latest published snapshot, or return an empty DataFrame if there is none."""
        return read_parquet_or_empty(
            self.spark, self._folder(self.count()), self.schema
        )

    def publish(self, rows: DataFrame) -> None:
        """Publish the next snapshot, which may derive from the current one. Single writer only."""
        snapshot_id = self.count() + 1
        parquet_sink(rows.to(self.schema), self._folder(snapshot_id))
        storage.write_note(self.spark, f"{self.path}/_published/{snapshot_id}", True)

    def _folder(self, snapshot_id: int) -> str:
        return f"{self.path}/slot-{snapshot_id % MAX_RETAINED_SNAPSHOTS}"
