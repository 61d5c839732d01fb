"""Profiling, cleaning and star schema queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators import cleaning, profiling, star
from claimforge.schema import CLAIM_KEY, DERIVED_MEASURES
from claimforge.sources.parquet import parquet_sink
from claimforge.sources.tables import read_clean_claims, read_star, read_table
from claimforge.storage import resolve_output_dir


def profile_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, schema, null counts and per-column statistics of the raw extract."""
    return profiling.profile(read_table(spark, data_dir, "raw_claims"))


def preview_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows of the raw extract."""
    return profiling.preview(read_table(spark, data_dir, "raw_claims"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each column in the raw extract."""
    return profiling.profile_cardinality(read_table(spark, data_dir, "raw_claims"))


def derive_payment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals, payment ratio and validity flag for each raw row."""
    return cleaning.standardize(read_table(spark, data_dir, "raw_claims")).select(
        *CLAIM_KEY,
        "total_services",
        "avg_submitted_charge",
        "avg_medicare_payment",
        *DERIVED_MEASURES,
        cleaning.is_valid().alias("is_valid"),
    )


def rejected_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows with all their columns and list them with their rejection reasons."""
    rejected_df = cleaning.rejected_claims(read_table(spark, data_dir, "raw_claims"))
    quarantined_df = parquet_sink(
        rejected_df, resolve_output_dir(spark, output, "rejected_claims")
    )
    return cleaning.rename_columns(quarantined_df).select(
        *CLAIM_KEY,
        "total_beneficiaries",
        "total_services",
        "avg_submitted_charge",
        "reasons",
    )


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider dimension."""
    return star.dim_provider(read_clean_claims(spark, data_dir))


def dim_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the procedure dimension."""
    return star.dim_procedure(read_clean_claims(spark, data_dir))


def fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claims fact table."""
    return star.fact_claims(read_clean_claims(spark, data_dir))


def star_join_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to the provider and procedure dimensions."""
    return star.denormalize_claims(read_star(spark, data_dir))
