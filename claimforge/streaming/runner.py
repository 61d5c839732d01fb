"""Helpers for starting streaming queries and deduplicating redelivered revisions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that resumes from `checkpoint`.

    If `every` is a trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise
    it processes all available data and terminates. State is kept on disk in RocksDB unless the
    session configures another state store provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if spark.conf.get(_STATE_STORE_SETTING, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate a stream by `revision_id`, however often or late a revision arrives.

    No watermark is set because it would drop late revisions, so the state holds one id per
    revision. Spark does not deduplicate a stream map-side, so each task first deduplicates its own
    Arrow batches. This keeps a heavily duplicated revision from overloading a single task after
    the shuffle. Only the ids are sent to Python.
    """

    def flag_first_occurrences(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    is_first_in_batch = arrow_udf(
        flag_first_occurrences, "boolean"
    ).asNondeterministic()
    return revisions.where(is_first_in_batch("revision_id")).dropDuplicates(
        ["revision_id"]
    )
