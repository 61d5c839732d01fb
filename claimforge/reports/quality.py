"""Data quality checks for issues that remain after cleaning and data lost in the star schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    sha2,
    some,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from claimforge.functions.money import to_money, sum_money
from claimforge.operators import cleaning
from claimforge.schema import CLAIM_KEY, PROCEDURE_ATTRIBUTES, PROVIDER_ATTRIBUTES


def attribute_conflicts(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return attributes with conflicting values for a key, along with the most frequent value."""
    variant_counts = df.dropna(subset=key).groupBy(key, *attributes).count()
    value_counts = (
        variant_counts.unpivot([key, "count"], list(attributes), "attribute", "value")
        .groupBy(key, "attribute", "value")
        .agg(F.sum("count").alias("rows"))
    )
    return (
        value_counts.groupBy(key, "attribute")
        .agg(
            count("*").alias("value_count"),
            F.sum("rows").alias("row_count"),
            F.min(struct(-col("rows"), "value"))["value"].alias("commonest_value"),
            F.max("rows").alias("commonest_rows"),
        )
        .where(col("value_count") > 1)
    )


def dimension_conflicts(clean_df: DataFrame) -> DataFrame:
    """Return the attribute conflicts that the provider and procedure dimensions must resolve."""

    def find_conflicts(
        dimension: str, key: str, attributes: Sequence[str]
    ) -> DataFrame:
        labels = lit(dimension).alias("dimension"), col(key).cast("string").alias(
            "key_value"
        )
        return (
            attribute_conflicts(clean_df, key, attributes)
            .select(*labels, "*")
            .drop(key)
        )

    return find_conflicts("provider", "provider_id", PROVIDER_ATTRIBUTES).unionByName(
        find_conflicts("procedure", "hcpcs_code", PROCEDURE_ATTRIBUTES)
    )


def find_duplicate_claims(raw_df: DataFrame) -> DataFrame:
    """Return claim keys with multiple valid rows, and the revenue added by exact duplicates."""
    claims = cleaning.filter_valid_claims(cleaning.rename_columns(raw_df)).dropna(
        subset=CLAIM_KEY
    )
    # Compare rows by a SHA-256 hash of all columns to avoid shuffling long strings.
    row_hash = unhex(sha2(to_json(struct(*claims.columns)), 256))
    variant_counts = (
        cleaning.total_medicare_payment(claims)
        .groupBy(*CLAIM_KEY, "total_medicare_payment", row_hash)
        .count()
    )
    payment = zeroifnull(to_money("total_medicare_payment"))
    row_count = col("count")
    return (
        variant_counts.groupBy(*CLAIM_KEY)
        .agg(
            F.sum(row_count).alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(payment * row_count).cast("double").alias("total_payment"),
            F.sum(payment * (row_count - 1)).cast("double").alias("copied_payment"),
        )
        .where(col("row_count") > 1)
    )


def reconciliation(raw_df: DataFrame) -> DataFrame:
    """Return row, provider and procedure counts and the total payment at each pipeline stage.

    The provider dimension is derived from the fact table, so every non-null provider ID matches.
    """
    is_valid = cleaning.is_valid()
    has_provider = col("provider_id").isNotNull()
    stages = {
        "raw": lit(True),
        "fact": is_valid,
        "rejected": ~is_valid,
        "reported": is_valid & has_provider,
        "unmatched": is_valid & ~has_provider,
        "examples": is_valid & (col("avg_medicare_payment") > 0),
    }
    claims = cleaning.standardize(raw_df).withColumns(stages)

    def agg_by_stage(df: DataFrame, **measures: dict[str, Column]) -> DataFrame:
        stage_structs = (
            struct(
                lit(stage).alias("stage"),
                *(measure[stage].alias(name) for name, measure in measures.items()),
            )
            for stage in stages
        )
        return df.agg(array(*stage_structs).alias("stages")).select(inline("stages"))

    def get_stage_flags(key: str) -> DataFrame:
        flags = (some(stage).alias(stage) for stage in stages)
        return claims.dropna(subset=key).groupBy(key).agg(*flags)

    # Use flags instead of exploding rows by stage, so each aggregate processes a row only once.
    subtotals = claims.groupBy(*stages).agg(
        count("*").alias("rows"), sum_money("total_medicare_payment").alias("payment")
    )

    def sum_by_stage(name: str, data_type: str) -> dict[str, Column]:
        return {
            stage: zeroifnull(F.sum(when(col(stage), col(name)))).cast(data_type)
            for stage in stages
        }

    key_counts = {stage: count_if(stage) for stage in stages}
    metric_dfs = [
        agg_by_stage(
            subtotals,
            row_count=sum_by_stage("rows", "long"),
            total_payment=sum_by_stage("payment", "double"),
        ),
        agg_by_stage(get_stage_flags("provider_id"), provider_count=key_counts),
        agg_by_stage(get_stage_flags("hcpcs_code"), procedure_count=key_counts),
    ]
    return reduce(lambda left, right: left.join(right, "stage"), metric_dfs).select(
        "stage", "row_count", "provider_count", "procedure_count", "total_payment"
    )


def consistency_checks(clean_df: DataFrame) -> DataFrame:
    """Count rows that pass, fail or evaluate to null per provider type and consistency rule."""
    payment = col("avg_medicare_payment")
    allowed = col("avg_medicare_allowed")
    beneficiary_days = col("total_bene_day_services")
    rules = {
        "payment_not_negative": payment >= 0,
        "payment_within_allowed": payment <= allowed,
        "allowed_within_charge": allowed <= col("avg_submitted_charge"),
        "patients_within_days": col("total_beneficiaries") <= beneficiary_days,
        "days_within_services": beneficiary_days <= col("total_services"),
        "code_well_formed": col("hcpcs_code").rlike(r"\A[0-9A-Z]{5}\z"),
    }
    outcomes = (
        struct(
            lit(rule).alias("rule_name"),
            count_if(col(rule)).alias("passed_rows"),
            count_if(~col(rule)).alias("failed_rows"),
            count_if(col(rule).isNull()).alias("unknown_rows"),
        )
        for rule in rules
    )
    return (
        clean_df.withColumns(rules)
        .groupBy("provider_type")
        .agg(array(*outcomes).alias("outcomes"))
        .select("provider_type", inline("outcomes"))
    )
