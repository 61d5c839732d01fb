"""A plain partitioned Parquet dataset with recoverable overwrites of individual partitions."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimforge import storage
from claimforge.session import settings
from claimforge.sources.parquet import parquet_partitioned_sink

PartitionValues = Sequence[str | None]

# Each task sorts its rows by partition before writing, so limit its input to what fits in memory.
STAGED_ROWS_PER_FILE = 250_000
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


@dataclass(frozen=True)
class PartitionedTable:
    """A dataset at `path`, partitioned by the `levels` columns. Supports one writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType
    levels: Sequence[str]

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole dataset, removing any partitions not present in `rows`."""
        parquet_partitioned_sink(
            rows.select(*self.schema.names), self.path, self.levels
        )

    def read(self) -> DataFrame:
        """Read with the declared schema, so a partition value like ``01`` is not inferred as 1."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def replace_folders(
        self,
        rows: DataFrame,
        partitions_to_clear: Sequence[PartitionValues] = (),
        clustered_rows: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate `partitions_to_clear`.

        `clustered_rows` are extra rows, already clustered by partition, that skip the shuffle.

        Partition overwrites are not atomic, and `rows` usually derives from the files it replaces.
        The new data is therefore staged first, so `recover` can finish an interrupted overwrite.
        """
        staged = rows.select(*self.schema.names).hint("rebalance", *self.levels)
        if clustered_rows is not None:
            staged = staged.unionByName(clustered_rows.select(*self.schema.names))
        with (
            storage.working_folder(self.spark, self._journal) as change_dir,
            storage.working_folder(self.spark, change_dir) as staging_dir,
        ):
            writer = staged.write.option("maxRecordsPerFile", STAGED_ROWS_PER_FILE)
            writer.parquet(f"{staging_dir}/rows")
            storage.write_note(
                self.spark, f"{staging_dir}/emptied.json", list(partitions_to_clear)
            )
            self._publish(change_dir)

    def recover(self) -> None:
        """Finish any interrupted overwrite. Call this before reading rows to modify them."""
        for change_name in storage.list_directory(self.spark, self._journal):
            self._publish(f"{self._journal}/{change_name}")

    @property
    def _journal(self) -> str:
        return f"{self.path}/_changes"

    def _publish(self, change_dir: str) -> None:
        """Apply a staged change once. A partially staged change leaves the dataset untouched."""
        entries = storage.list_directory(self.spark, change_dir)
        if "published" in entries:
            return
        for staging_dir in (
            f"{change_dir}/{name}" for name in entries if name.startswith("work-")
        ):
            partitions_to_clear = storage.read_metadata_file(
                self.spark, f"{staging_dir}/emptied.json"
            )
            if partitions_to_clear is None:
                return
            rows = self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")
            with settings(self.spark, _SMALL_SPLIT_CONF):
                parquet_partitioned_sink(
                    rows,
                    self.path,
                    self.levels,
                    keep_other_folders=True,
                    rebalance=False,
                )
            if partitions_to_clear:
                self._overwrite_with_nothing(partitions_to_clear)
            storage.write_note(self.spark, f"{change_dir}/published", True)

    def _overwrite_with_nothing(self, partitions: Sequence[PartitionValues]) -> None:
        """Truncate partitions with a static overwrite; dynamic mode skips those that get no rows.

        Each partition is identified by the values of the leading partition columns.
        """
        view = f"partitioned_{uuid.uuid4().hex}"
        reader = self.spark.read.schema(self.schema).option(
            "partitionOverwriteMode", "static"
        )
        reader.parquet(self.path).createTempView(view)
        try:
            for partition in partitions:
                values = dict(zip(self.levels, partition))
                partition_spec = ", ".join(
                    (
                        f"{column} = {_to_sql_literal(values[column])}"
                        if column in values
                        else column
                    )
                    for column in self.levels
                )
                nulls = ", ".join(["NULL"] * (len(self.schema) - len(values)))
                self.spark.sql(
                    f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
                )
        finally:
            self.spark.catalog.dropTempView(view)


def _to_sql_literal(value: str | None) -> str:
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
