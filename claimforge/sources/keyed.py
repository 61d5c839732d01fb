"""A Parquet table with upserts, where a newer version of a key replaces all rows for that key.

The table consists of a base, ``part=0``, and deltas from later merges. A merge writes only its
incoming rows, as a new delta, and never reads the base. Versions are resolved at read time
(merge-on-read). `compact` merges the deltas into a new base in the inactive one of two slots.

Each change ends by writing a small commit file that lists the active slot and deltas. Readers never
see a partial change, and an interrupted one needs no recovery. Supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from claimforge import storage
from claimforge.operators.skew import skew_aware_join
from claimforge.schema import INT, build_schema
from claimforge.sources.parquet import parquet_sink

# At this many deltas, a merge compacts them into its own delta to limit the files readers open.
MAX_DELTAS = 32

_SLOT, _PART = "slot", "part"
_PARTITION_SCHEMA = build_schema(**{_SLOT: INT, _PART: INT})
_BASE = 0


class _Commit(NamedTuple):
    number: int
    slot: int = 0
    deltas: Sequence[int] = ()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored at `path`.

    `version` orders the updates for a key, and a null version is older than any other. To delete
    a key, upsert a tombstone row that readers filter out, so an older update cannot restore it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    version: Sequence[str]

    @classmethod
    def create(
        cls, rows: DataFrame, path: str, key: Sequence[str], version: Sequence[str]
    ) -> "KeyedTable":
        """Create the table from its initial rows, overwriting any data at `path`."""
        spark = rows.sparkSession
        schema = rows.schema.toNullable()
        metadata = {"key": list(key), "version": list(version)}
        _overwrite_directory(path, rows, {_SLOT: 0, _PART: _BASE})
        storage.write_note(
            spark, f"{path}/_layout.json", {"schema": schema.jsonValue(), **metadata}
        )
        return cls(spark, path, schema, **metadata)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open a table previously written to `path` by `create`."""
        metadata = storage.read_metadata_file(spark, f"{path}/_layout.json")
        if metadata is None:
            raise FileNotFoundError(f"no keyed table at {path}")
        return cls(spark, path, StructType.fromJson(metadata.pop("schema")), **metadata)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether `create` has completed for this path."""
        return storage.exists(spark, f"{path}/_layout.json")

    def read(self) -> DataFrame:
        """Read the table as of the last commit. No rows are shuffled while the deltas are small."""
        commit = self._last_commit()
        base = self._parts(commit, [_BASE])
        if not commit.deltas:
            return base
        deltas = self._parts(commit, commit.deltas)
        updated_keys = self._winners(deltas, base)
        unchanged = skew_aware_join(
            base, updated_keys.select(*self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(self._rows_of(deltas, updated_keys))

    def merge(self, updates: DataFrame) -> None:
        """Upsert the rows of each key's latest version, if it is newer than the stored version.

        Merges are idempotent, even after an interruption, and their order does not matter.
        Updates with a null in their key or version are ignored.
        """
        commit = self._last_commit()
        commit_id = commit.number + 1
        delta_ids = commit.deltas
        deltas = self._parts(commit, delta_ids)
        updates = updates.dropna(subset=[*self.key, *self.version]).select(
            *self.schema.names
        )
        with storage.working_folder(self.spark) as work_dir:
            updates = storage.materialize(updates, f"{work_dir}/offers")
            updated_keys = storage.materialize(
                self._winners(updates, deltas), f"{work_dir}/winners"
            )
            if updated_keys.isEmpty():
                return
            rows = self._rows_of(updates, updated_keys)
            if len(delta_ids) >= MAX_DELTAS:
                latest_rows = self._rows_of(deltas, self._newest(deltas))
                unchanged = skew_aware_join(
                    latest_rows, updated_keys.select(*self.key), self.key, "left_anti"
                )
                rows, delta_ids = rows.unionByName(unchanged), ()
            parquet_sink(rows, f"{self.path}/{_SLOT}={commit.slot}/{_PART}={commit_id}")
        self._commit(_Commit(commit_id, commit.slot, [*delta_ids, commit_id]))

    def compact(self) -> None:
        """Merge the deltas into a new base. Run this once they are a sizable share of the table."""
        commit = self._last_commit()
        if commit.deltas:
            inactive_slot = 1 - commit.slot
            _overwrite_directory(
                f"{self.path}/{_SLOT}={inactive_slot}", self.read(), {_PART: _BASE}
            )
            self._commit(_Commit(commit.number + 1, inactive_slot))

    @property
    def _version(self) -> Column:
        return struct(*self.version)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(F.max(self._version).alias("newest"))

    def _winners(self, updates: DataFrame, existing: DataFrame) -> DataFrame:
        """Return new or updated keys with their `newest` version, reading no other columns."""
        latest_versions = self._newest(updates)
        existing_versions = existing.select(*self.key, *self.version).where(
            isnotnull(self.version[0])
        )
        stale = skew_aware_join(existing_versions, latest_versions, self.key).where(
            self._version >= col("newest")
        )
        return latest_versions.join(
            stale.select(*self.key).distinct(), list(self.key), "left_anti"
        )

    def _rows_of(self, rows: DataFrame, latest_versions: DataFrame) -> DataFrame:
        key_versions = latest_versions.select(*self.key, "newest.*")
        return skew_aware_join(
            rows, key_versions, [*self.key, *self.version], "left_semi"
        )

    def _parts(self, commit: _Commit, part_ids: Sequence[int]) -> DataFrame:
        all_rows = self.spark.read.schema(
            StructType([*self.schema, *_PARTITION_SCHEMA])
        ).parquet(self.path)
        partition_filter = (col(_SLOT) == commit.slot) & col(_PART).isin(list(part_ids))
        return all_rows.where(partition_filter).drop(*_PARTITION_SCHEMA.names)

    def _last_commit(self) -> _Commit:
        commit_id = storage.max_numeric_name(self.spark, f"{self.path}/_commits")
        metadata = storage.read_metadata_file(
            self.spark, f"{self.path}/_commits/{commit_id}"
        )
        return _Commit(**metadata) if metadata else _Commit(commit_id)

    def _commit(self, commit: _Commit) -> None:
        storage.write_note(
            self.spark, f"{self.path}/_commits/{commit.number}", commit._asdict()
        )


def _overwrite_directory(
    directory: str, rows: DataFrame, partition_spec: dict[str, int]
) -> None:
    """Overwrite the whole directory, writing `rows` to the partition given by `partition_spec`."""
    writer = rows.withColumns(
        {name: lit(value) for name, value in partition_spec.items()}
    ).write
    writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(directory, mode="overwrite", partitionBy=list(partition_spec))
