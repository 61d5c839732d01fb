"""The processed zone: clean claims partitioned by provider type and state."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    sha2,
    when,
)

from claimforge.functions.money import sum_money
from claimforge.functions.text import empty_to_null
from claimforge.schema import (
    CLEAN_CLAIMS,
    ZONE_PARTITION_COLUMN_COPIES,
    ZONE_PARTITION_COLUMNS,
)
from claimforge.sources.partitioned import PartitionedTable

# Stays within the 255-byte file name limit even if every character has to be escaped.
MAX_PARTITION_VALUE_BYTES = 80

# Partition directories with these names would be read as null or skipped entirely.
_RESERVED_PARTITION_PATTERN = r"\A__HIVE_DEFAULT_PARTITION__\z|\._COPYING_\z"


def _encode_partition_value(value: Column) -> Column:
    is_path_safe = (octet_length(value) <= MAX_PARTITION_VALUE_BYTES) & ~value.rlike(
        _RESERVED_PARTITION_PATTERN
    )
    return when(is_path_safe, empty_to_null(value)).otherwise(sha2(value, 256))


def encode_partition_columns(claims: DataFrame) -> DataFrame:
    """Encode provider type and state as partition values, hashing oversized or reserved ones."""
    return claims.withColumns(
        {
            column: _encode_partition_value(col(column))
            for column in ZONE_PARTITION_COLUMNS
        }
    )


def restore_partition_columns(encoded_df: DataFrame) -> DataFrame:
    """Undo `encode_partition_columns` using the in-file column copies. Empty values become null."""
    column_pairs = zip(ZONE_PARTITION_COLUMNS, ZONE_PARTITION_COLUMN_COPIES)
    return encoded_df.withColumns(
        {
            column: empty_to_null(col(copy_column))
            for column, copy_column in column_pairs
        }
    )


@dataclass(frozen=True)
class ProcessedZone:
    """The processed zone at `path`. Null and empty values share a partition and read as null."""

    spark: SparkSession
    path: str

    @property
    def folders(self) -> PartitionedTable:
        """The underlying partitioned table, with encoded provider type and state values."""
        return PartitionedTable(
            self.spark, self.path, CLEAN_CLAIMS, ZONE_PARTITION_COLUMNS
        )

    def overwrite(self, clean_df: DataFrame) -> None:
        """Overwrite the entire zone, removing stale partitions from earlier writes."""
        self.folders.overwrite(encode_partition_columns(clean_df))

    def read(self) -> DataFrame:
        """Read all claims in the zone."""
        return restore_partition_columns(self.folders.read())

    def read_state(self, state: str | None) -> DataFrame:
        """Read one state's claims, using partition pruning to skip all other files."""
        partition_value = _encode_partition_value(lit(state).cast("string"))
        return restore_partition_columns(
            self.folders.read().where(col("state") == partition_value)
        )

    def manifest(self) -> DataFrame:
        """Return each partition's total payment and its row, distinct provider and file counts."""
        claims = self.read()
        # Each data file has exactly one first row, so counting those avoids a second distinct count.
        is_first_row = claims.metadataColumn("_metadata")["row_index"] == 0
        per_provider = claims.groupBy(*ZONE_PARTITION_COLUMNS, "provider_id").agg(
            count("*").alias("rows"),
            sum_money("total_medicare_payment").alias("payment"),
            count_if(is_first_row).alias("files"),
        )
        return per_provider.groupBy(*ZONE_PARTITION_COLUMNS).agg(
            F.sum("rows").alias("row_count"),
            count("provider_id").alias("provider_count"),
            F.sum("payment").cast("double").alias("total_payment"),
            F.sum("files").alias("file_count"),
        )


def get_most_frequent_state(claims: DataFrame) -> str | None:
    """Return the non-empty state with the most claims, or None. Ties are broken alphabetically."""
    counts = claims.where(col("state") != "").groupBy("state").count()
    top_row = counts.orderBy(desc("count"), "state").first()
    return top_row.state if top_row else None
