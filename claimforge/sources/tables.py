"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators.cleaning import clean_claims, standardize
from claimforge.operators.star import Star, build_star_schema
from claimforge.schema import INPUT_TABLES
from claimforge.session import parallelism

BATCH_BYTES_PER_TASK = 512 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, scaling the micro-batch size with parallelism."""
    batch_bytes = BATCH_BYTES_PER_TASK * parallelism(spark)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(glob_pattern)


def read_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw extract, keeping only valid rows."""
    return clean_claims(read_table(spark, data_dir, "raw_claims"))


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Build the star schema tables from the raw extract."""
    return build_star_schema(read_clean_claims(spark, data_dir))


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all revisions, including invalid ones, standardized to the clean schema."""
    return standardize(read_table(spark, data_dir, "claim_revisions"))
