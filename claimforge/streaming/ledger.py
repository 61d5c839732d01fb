"""Revenue by state, updated incrementally as claims are added, restated or moved between states.

Each micro-batch applies a claim's latest revision and retracts its previous *position*, that is,
its contribution to the totals. These datasets are stored under the ledger's path:

- ``positions/opening``: the baseline positions from the extract.
- ``positions/<slot>``: the positions written by one batch. The first batch of each cycle compacts
  all revised positions, so later batches read a bounded number of directories and slots are reused.
- ``totals``: a snapshot of all state totals after each batch. Publishing it commits the batch.

Positions are sorted by `key_range`, a hash bucket of the claim key, and stored in small row groups.
A batch reads only the row groups of the affected buckets.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from claimforge import storage
from claimforge.functions.money import MONEY
from claimforge.operators.cleaning import standardize
from claimforge.operators.skew import skew_aware_join, get_min_rows_per_salt
from claimforge.revisions.latest import (
    get_latest_revisions,
    as_baseline_revisions,
    with_contribution,
)
from claimforge.schema import (
    BIGINT,
    CLAIM_KEY,
    INT,
    REVISION_ORDER,
    STRING,
    TIMESTAMP,
    build_schema,
)
from claimforge.sources.snapshots import SnapshotStore
from claimforge.streaming.runner import start

# Bounds the size of the IN list in a batch's `key_range` filter.
MAX_KEY_RANGES = 100_000
BATCHES_PER_CYCLE = 32

_POSITIONS_SCHEMA = build_schema(
    key_range=INT,
    provider_id=BIGINT,
    hcpcs_code=STRING,
    place_of_service=STRING,
    published_at=TIMESTAMP,
    revision_id=BIGINT,
    state=STRING,
    claim_rows=BIGINT,
    payment=MONEY,
)
_TOTALS_SCHEMA = build_schema(state=STRING, claim_rows=BIGINT, payment=MONEY)


def _sum_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("claim_rows", "payment"))
    return rows.groupBy(*keys).agg(*sum_exprs)


def _as_positions(claims: DataFrame, num_buckets: int) -> DataFrame:
    bucket = pmod(xxhash64(*CLAIM_KEY), lit(num_buckets)).cast("int")
    return claims.withColumn("key_range", bucket).select(*_POSITIONS_SCHEMA.names)


def _build_ledger_entries(
    updates: DataFrame, existing_positions: DataFrame
) -> DataFrame:
    """Return non-stale updates with `sign` 1 and the positions they replace with `sign` -1."""
    version = struct(*REVISION_ORDER)
    is_update = col("sign") > 0
    entries = updates.withColumn("sign", lit(1)).unionByName(
        existing_positions.withColumn("sign", lit(-1))
    )
    # A claim has at most one row per batch and state here, regardless of its source row count.
    claim_window = Window.partitionBy(*CLAIM_KEY)
    incoming_version = col("offered")
    current_version = col("standing")
    version_columns = {
        "offered": F.max(when(is_update, version)).over(claim_window),
        "standing": F.max(when(~is_update, version)).over(claim_window),
    }
    should_apply = (current_version.isNull() | (current_version < incoming_version)) & (
        is_update | (version == current_version)
    )
    return (
        entries.withColumns(version_columns).where(should_apply).drop(*version_columns)
    )


@dataclass(frozen=True)
class RevenueLedger:
    """A revenue ledger stored under `path`, tied to a single stream and its checkpoint."""

    spark: SparkSession
    path: str

    def follow(
        self,
        clean_df: DataFrame,
        revisions: DataFrame,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Apply a stream of raw revisions. `clean_df` initializes the ledger on the first run."""
        metadata_path = f"{self.path}/key_ranges.json"
        if not storage.exists(self.spark, metadata_path):
            target_buckets = math.ceil(
                clean_df.count() / get_min_rows_per_salt(clean_df)
            )
            storage.write_note(
                self.spark, metadata_path, min(max(1, target_buckets), MAX_KEY_RANGES)
            )
        num_buckets = storage.read_metadata_file(self.spark, metadata_path)
        if not self._snapshots.count():
            baseline_df = as_baseline_revisions(
                _sum_by_keys(with_contribution(clean_df), *CLAIM_KEY, "state")
            )
            self._store_positions(_as_positions(baseline_df, num_buckets), "opening")
            self._snapshots.publish(_sum_by_keys(self._positions(["opening"]), "state"))
        updates = _as_positions(with_contribution(standardize(revisions)), num_buckets)
        return start(
            self.spark, updates.writeStream.foreachBatch(self._post), checkpoint, every
        )

    def totals(self) -> DataFrame:
        """Return `claim_rows` and `total_payment` for each state that has valid claims."""
        payment = col("payment").cast("double").alias("total_payment")
        return self._snapshots.read().select("state", "claim_rows", payment)

    def booked_positions(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return the positions from the extract and earlier batches for the claims in `updates`."""
        affected_buckets = [
            str(row.key_range)
            for row in updates.select("key_range").distinct().collect()
        ]
        prior_positions = self._positions(["opening", *self._slots_before(batch_id)])
        candidates = prior_positions.where(
            f"key_range IN ({', '.join(affected_buckets) or 'NULL'})"
        )
        return skew_aware_join(
            candidates, updates.select(*CLAIM_KEY), CLAIM_KEY, "left_semi"
        )

    @property
    def _snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.path}/totals", _TOTALS_SCHEMA)

    def _post(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it is already committed. Never overwrites data it reads."""
        if batch_id < self._snapshots.count() - 1:
            return
        with storage.working_folder(self.spark) as work_dir:
            updates = storage.materialize(
                get_latest_revisions(batch_df), f"{work_dir}/offers"
            )
            entries = _build_ledger_entries(
                updates, self.booked_positions(updates, batch_id)
            )
            entries = storage.materialize(entries, f"{work_dir}/entries")

            positions = entries.where(col("sign") > 0).drop("sign")
            if batch_id and batch_id % BATCHES_PER_CYCLE == 0:
                prior_positions = self._positions(self._slots_before(batch_id))
                positions = get_latest_revisions(positions.unionByName(prior_positions))
            self._store_positions(positions, self._slot(batch_id))

            signed_amounts = {
                name: col(name) * col("sign") for name in ("claim_rows", "payment")
            }
            deltas = entries.withColumns(signed_amounts).select(*_TOTALS_SCHEMA.names)
            totals = _sum_by_keys(deltas.unionByName(self._snapshots.read()), "state")
            self._snapshots.publish(totals.where(col("claim_rows") > 0))

    def _slot(self, batch_id: int) -> str:
        return str(batch_id % (BATCHES_PER_CYCLE + 1))

    def _slots_before(self, batch_id: int) -> list[str]:
        """Return the slots of earlier batches, starting with the most recent compaction."""
        last_compaction_id = (
            max(0, batch_id - 1) // BATCHES_PER_CYCLE * BATCHES_PER_CYCLE
        )
        return [
            self._slot(prior_id) for prior_id in range(last_compaction_id, batch_id)
        ]

    def _positions(self, slots: list[str]) -> DataFrame:
        paths = (f"{self.path}/positions/{slot}" for slot in slots)
        return self.spark.read.schema(_POSITIONS_SCHEMA).parquet(*paths)

    def _store_positions(self, positions: DataFrame, slot: str) -> None:
        writer = (
            positions.repartition("key_range").sortWithinPartitions("key_range").write
        )
        writer = writer.option(
            "parquet.block.row.count.limit", get_min_rows_per_salt(positions)
        )
        writer.parquet(f"{self.path}/positions/{slot}", mode="overwrite")
