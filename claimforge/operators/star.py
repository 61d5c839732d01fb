"""The star schema: a claims fact table with provider and procedure dimensions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from claimforge.operators.skew import skew_aware_join, materialize_for_size_stats
from claimforge.schema import PROCEDURE_ATTRIBUTES, PROVIDER_ATTRIBUTES, STAR_TABLES


class Star(NamedTuple):
    """The fact and dimension tables, either materialized or lazily evaluated."""

    fact_claims: DataFrame
    dim_provider: DataFrame
    dim_procedure: DataFrame


def dimension(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the minimum attribute tuple (nulls sort first).

    Unlike `dropDuplicates`, the result does not depend on row order. Partial aggregation leaves
    one row per key per task before the shuffle, so hot keys do not cause skew.
    """
    min_attributes = F.min(struct(*attributes)).alias("attributes")
    return df.groupBy(key).agg(min_attributes).select(key, "attributes.*")


def dim_provider(clean_df: DataFrame) -> DataFrame:
    """Return one attribute tuple per provider. Null IDs are grouped into a single row."""
    return dimension(clean_df, "provider_id", PROVIDER_ATTRIBUTES)


def dim_procedure(clean_df: DataFrame) -> DataFrame:
    """Return one attribute tuple per procedure code. Null codes are grouped into a single row."""
    return dimension(clean_df, "hcpcs_code", PROCEDURE_ATTRIBUTES)


def fact_claims(clean_df: DataFrame) -> DataFrame:
    """Select the two keys and ten measures of each cleaned claim, keeping duplicates."""
    return clean_df.select(*STAR_TABLES["fact_claims"].names)


def build_star_schema(clean_df: DataFrame) -> Star:
    """Build the fact and dimension tables from cleaned claims."""
    return Star(fact_claims(clean_df), dim_provider(clean_df), dim_procedure(clean_df))


def star_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str = "provider_id"
) -> DataFrame:
    """Inner join fact rows to a dimension, dropping rows with null or unmatched keys."""
    return skew_aware_join(fact_df, dim_df, [key])


def denormalize_claims(star: Star) -> DataFrame:
    """Add provider and procedure attributes to each fact row that has a matching provider."""
    fact_df = star.fact_claims.select(
        "provider_id", "hcpcs_code", "total_services", "total_medicare_payment"
    )
    providers_df = star.dim_provider.select(
        "provider_id", "provider_name", "state", "provider_type"
    )
    procedures_df = star.dim_procedure.select(
        "hcpcs_code", "hcpcs_desc", "drug_indicator"
    )
    # Join procedures last to keep their long descriptions out of the shuffle by provider.
    joined_df = skew_aware_join(
        star_join(fact_df, providers_df),
        materialize_for_size_stats(procedures_df),
        ["hcpcs_code"],
        "left",
    )
    return joined_df.select(
        *providers_df.columns,
        *procedures_df.columns,
        "total_services",
        "total_medicare_payment"
    )


def per_provider(
    fact_df: DataFrame, providers_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate fact rows by provider, then join the provider attributes.

    Aggregating first leaves one row per key on both sides, so the join cannot be skewed and
    reuses the partitioning of the aggregate.
    """
    return (
        fact_df.groupBy("provider_id")
        .agg(*aggregates)
        .join(providers_df, "provider_id")
    )
