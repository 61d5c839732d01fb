"""Load the star schema tables into the session catalog and query them with SQL.

Loads are blue-green: each table has two directories, or slots. A load writes to the inactive slots,
records the newly active slots in a single commit file, and then updates the catalog locations. The
old rows therefore stay readable until the new ones are fully written. The commit file, not the
catalog, is the source of truth. Concurrent writers are not supported.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimforge import storage
from claimforge.operators.star import Star
from claimforge.schema import STAR_TABLES
from claimforge.session import run_concurrently, create_small_df
from claimforge.sources.parquet import parquet_sink, parquet_typed_scan


@dataclass(frozen=True)
class Warehouse:
    """A catalog `database` whose tables are stored under `location`."""

    spark: SparkSession
    database: str
    location: str

    def table(self, name: str) -> DataFrame:
        """Return a loaded table as a DataFrame."""
        return self.spark.table(f"{self.database}.{name}")

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def star(self) -> Star:
        """Return the three star schema tables as of the last committed load."""
        self.attach()
        return Star(*map(self.table, Star._fields))

    def recreate_table(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        self.replace_tables({name: create_small_df(self.spark, [], schema)})

    def truncate_load(self, name: str, path: str, schema: StructType) -> int:
        """Replace a table with a schema-validated Parquet dataset and return its row count."""
        self.replace_tables({name: parquet_typed_scan(self.spark, path, schema)})
        return self.table(name).count()

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given tables. No table changes until all writes have completed."""
        self.attach()
        load_id, active_slots = self._last_load()
        staging_slots = {
            name: "b" if active_slots.get(name) == "a" else "a" for name in tables
        }
        run_concurrently(
            self.spark,
            lambda name: parquet_sink(tables[name], self._folder(name, staging_slots)),
            tables,
        )
        storage.write_note(
            self.spark,
            f"{self.location}/_loads/{load_id + 1}",
            active_slots | staging_slots,
        )
        self.attach()

    def attach(self) -> None:
        """Sync the catalog with the last committed load.

        This completes a load that was interrupted during the catalog update and re-registers
        tables missing from the catalog. A table is dropped only if its schema has changed.
        """
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, storage.qualify_path(self.spark, self.location)],
        )
        _, active_slots = self._last_load()
        for name in active_slots:
            self._point(name, self._folder(name, active_slots))

    def _point(self, name: str, path: str) -> None:
        table = f"{self.database}.{name}"
        if self.has_table(name):
            details = self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(?)", [table]
            ).collect()
            if (
                unquote({row.col_name: row.data_type for row in details}["Location"])
                == path
            ):
                return
            if self.table(name).schema == self.spark.read.parquet(path).schema:
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table, path]
                )
                return
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [table])
        self.spark.catalog.createTable(table, path, "parquet")

    def _last_load(self) -> tuple[int, dict[str, str]]:
        """Return the number of committed loads and each table's active slot."""
        load_id = storage.max_numeric_name(self.spark, f"{self.location}/_loads")
        return (
            load_id,
            storage.read_metadata_file(self.spark, f"{self.location}/_loads/{load_id}")
            or {},
        )

    def _folder(self, name: str, slots: Mapping[str, str]) -> str:
        return storage.qualify_path(self.spark, f"{self.location}/{name}/{slots[name]}")


def read_curated_star(spark: SparkSession, path: str) -> Star:
    """Read the curated star schema tables, validating each against its declared schema."""

    def read_validated_table(name: str) -> DataFrame:
        return parquet_typed_scan(spark, f"{path}/{name}", STAR_TABLES[name])

    return Star._make(run_concurrently(spark, read_validated_table, Star._fields))


def run_sql_query(
    star: Star, query: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query, with optional ``:name`` parameters, against the star schema tables.

    They are registered as the temporary views `fact_claims`, `dim_provider` and `dim_procedure`.
    """
    for name, table in star._asdict().items():
        table.createOrReplaceTempView(name)
    return star.fact_claims.sparkSession.sql(query, args=dict(args or {}))
