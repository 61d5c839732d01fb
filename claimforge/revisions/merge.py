"""Incrementally merge revisions into stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from claimforge.functions.text import json_object
from claimforge.operators.cleaning import filter_valid_claims
from claimforge.operators.key_filter import KeyFilter
from claimforge.operators.skew import equi_join, skew_aware_join
from claimforge.revisions.latest import get_latest_revisions, as_baseline_revisions
from claimforge.schema import (
    CLAIM_KEY,
    DERIVED_MEASURES,
    REVISION_ORDER,
    SOURCE_MEASURES,
    ZONE_PARTITION_COLUMNS,
)
from claimforge.session import materialize_small_df
from claimforge.sources.keyed import KeyedTable
from claimforge.sources.partitioned import PartitionValues
from claimforge.sources.zone import (
    ProcessedZone,
    encode_partition_columns,
    restore_partition_columns,
)
from claimforge.storage import materialize

# When a partition is rewritten, files below this size are compacted together with its new rows.
SMALL_FILE_BYTES = 256 * 2**10

_FACT_COLUMNS = [*CLAIM_KEY, *SOURCE_MEASURES, *DERIVED_MEASURES]


def store_facts(clean_df: DataFrame, path: str) -> KeyedTable:
    """Create a fact table keyed by the full claim key so that revisions can be merged into it."""
    facts = as_baseline_revisions(clean_df.select(*_FACT_COLUMNS))
    return KeyedTable.create(facts, path, CLAIM_KEY, REVISION_ORDER)


def merge_into_facts(facts: KeyedTable, revisions: DataFrame) -> None:
    """Insert, update and delete facts. An invalid revision is stored as a tombstone."""
    facts.merge(get_latest_revisions(revisions.select(*_FACT_COLUMNS, *REVISION_ORDER)))


def read_current_facts(facts: KeyedTable) -> DataFrame:
    """Read the current facts, excluding tombstones. `revision_id` is null for unrevised rows."""
    return filter_valid_claims(facts.read()).select(*_FACT_COLUMNS, "revision_id")


def merge_into_zone(zone: ProcessedZone, revisions: DataFrame) -> DataFrame:
    """Rewrite only the affected partitions and return row counts for every partition.

    The zone is unversioned, so `revisions` must include each claim's latest revision to date.
    """
    zone.folders.recover()
    target = zone.folders.read()
    changes = materialize(
        get_latest_revisions(revisions.select(*target.columns, *REVISION_ORDER))
    )
    revised_keys = changes.select(*CLAIM_KEY, lit(True).alias("is_revised"))
    upserts = restore_partition_columns(
        filter_valid_claims(changes).select(*target.columns)
    )

    target_keys = restore_partition_columns(target).select(
        *ZONE_PARTITION_COLUMNS, *CLAIM_KEY
    )
    flagged_target = skew_aware_join(target_keys, revised_keys, CLAIM_KEY, "left")
    flagged_upserts = upserts.select(
        *ZONE_PARTITION_COLUMNS, lit(True).alias("is_added")
    )
    # One row per partition, so no larger than the file listing Spark already holds for the zone.
    partition_stats = materialize_small_df(
        flagged_target.unionByName(flagged_upserts, allowMissingColumns=True)
        .groupBy(*ZONE_PARTITION_COLUMNS)
        .agg(
            count_if(col("is_added").isNull()).alias("rows_before"),
            count("is_revised").alias("rows_removed"),
            count("is_added").alias("rows_added"),
        )
        .withColumn("is_rewritten", col("rows_removed") + col("rows_added") > 0)
    )

    encoded_stats = encode_partition_columns(partition_stats)
    affected_partitions = encoded_stats.where("is_rewritten")
    if not affected_partitions.isEmpty():
        rows_to_copy, rows_to_compact = _split_unchanged_rows(
            target.where(_partition_filter(affected_partitions)), revised_keys
        )
        rows_to_shuffle = rows_to_compact.unionByName(encode_partition_columns(upserts))
        zone.folders.replace_folders(
            rows_to_shuffle, _find_empty_partitions(encoded_stats), rows_to_copy
        )

    counts_after = zone.read().groupBy(*ZONE_PARTITION_COLUMNS).count()
    return equi_join(
        partition_stats, counts_after, ZONE_PARTITION_COLUMNS, "left"
    ).select(
        *ZONE_PARTITION_COLUMNS,
        "rows_before",
        "rows_removed",
        "rows_added",
        zeroifnull("count").alias("rows_after"),
        "is_rewritten",
    )


def _split_unchanged_rows(
    target: DataFrame, revised_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split unrevised rows into those to copy directly from large files and those to compact."""
    is_small = target.metadataColumn("_metadata")["file_size"] < SMALL_FILE_BYTES
    with_size_flag = target.withColumn("is_small", is_small)
    candidates, non_candidates = KeyFilter.of(revised_keys, CLAIM_KEY).split(
        with_size_flag
    )
    unmatched = skew_aware_join(candidates, revised_keys, CLAIM_KEY, "left_anti")
    rows_to_copy = non_candidates.where("NOT is_small")
    rows_to_compact = non_candidates.where("is_small").unionByName(unmatched)
    return rows_to_copy.drop("is_small"), rows_to_compact.drop("is_small")


def _partition_filter(partitions: DataFrame) -> Column:
    """Build a predicate on the partition columns only, so that Spark can prune partitions."""
    partition_key = json_object(*ZONE_PARTITION_COLUMNS)
    return partition_key.isin(
        [key for (key,) in partitions.select(partition_key).collect()]
    )


def _find_empty_partitions(partition_stats: DataFrame) -> list[PartitionValues]:
    """Return the partitions the merge leaves empty: whole provider types, or states within one."""
    remaining_rows = col("rows_before") - col("rows_removed") + col("rows_added")
    counts = partition_stats.select(*ZONE_PARTITION_COLUMNS, remaining_rows).collect()
    non_empty_types = {
        provider_type for provider_type, _, row_count in counts if row_count
    }
    empty_partitions = (
        (provider_type, state) if provider_type in non_empty_types else (provider_type,)
        for provider_type, state, row_count in counts
        if not row_count
    )
    return list(dict.fromkeys(empty_partitions))
