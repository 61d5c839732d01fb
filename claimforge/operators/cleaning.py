"""Raw claim cleaning: column renames, null defaults, derived measures and validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, try_divide, when

from claimforge.functions.money import round_half_up
from claimforge.schema import CLEAN_NAMES, DROPPED_COLUMNS, ZONE_PARTITION_COLUMNS

# Minimum beneficiary count for a published row, and defaults for missing name fields.
MIN_BENEFICIARIES = 11
DEFAULTS = {"first_name": "Unknown", "credentials": "Unknown"}

_RAW_NAMES = {clean: raw for raw, clean in CLEAN_NAMES.items()}


def drop_columns(
    claims: DataFrame, columns: Sequence[str] = DROPPED_COLUMNS
) -> DataFrame:
    """Drop unused columns. Missing columns are ignored."""
    return claims.drop(*columns)


def rename_columns(
    claims: DataFrame, names: Mapping[str, str] = CLEAN_NAMES
) -> DataFrame:
    """Rename source columns to their clean names. Missing columns are ignored."""
    return claims.withColumnsRenamed(dict(names))


def fill_defaults(
    claims: DataFrame, defaults: Mapping[str, str] = DEFAULTS
) -> DataFrame:
    """Fill nulls only in the columns listed in `defaults`."""
    return claims.fillna(dict(defaults))


def total_from_average(avg_col: str) -> Column:
    """Multiply a per-service average by `total_services` and round to cents."""
    return round_half_up(col("total_services") * col(avg_col), 2)


def total_submitted_charge(claims: DataFrame) -> DataFrame:
    """Add the total submitted charge for each row's services."""
    return claims.withColumn(
        "total_submitted_charge", total_from_average("avg_submitted_charge")
    )


def total_medicare_payment(claims: DataFrame) -> DataFrame:
    """Add the total Medicare payment for each row's services."""
    return claims.withColumn(
        "total_medicare_payment", total_from_average("avg_medicare_payment")
    )


def payment_ratio(claims: DataFrame) -> DataFrame:
    """Add the payment-to-charge ratio. A zero charge is treated as one dollar."""
    charge = col("avg_submitted_charge")
    payment = col("avg_medicare_payment")
    ratio = when(charge == 0, payment).otherwise(try_divide(payment, charge))
    return claims.withColumn("payment_ratio", round_half_up(ratio, 4))


def copy_partition_keys(
    claims: DataFrame, keys: Sequence[str] = ZONE_PARTITION_COLUMNS
) -> DataFrame:
    """Copy partition columns so their values are stored in the data files, not just the paths."""
    return claims.withColumns({f"{key}_col": col(key) for key in keys})


def is_valid_claim(min_beneficiaries: int = MIN_BENEFICIARIES) -> Column:
    """Return the validity predicate in a form that allows Parquet pushdown. Null means invalid."""
    return (
        (col("avg_submitted_charge") > 0)
        & (col("total_services") > 0)
        & (col("total_beneficiaries") >= min_beneficiaries)
    )


def is_valid() -> Column:
    """Return the validity predicate as a non-nullable flag."""
    return coalesce(is_valid_claim(), lit(False))


def filter_valid_claims(
    claims: DataFrame, min_beneficiaries: int = MIN_BENEFICIARIES
) -> DataFrame:
    """Keep rows with a positive charge and service count that meet `min_beneficiaries`."""
    return claims.where(is_valid_claim(min_beneficiaries))


def standardize(raw_claims: DataFrame) -> DataFrame:
    """Convert raw rows to the clean schema without filtering. Extra columns pass through."""
    return (
        raw_claims.transform(drop_columns)
        .transform(rename_columns)
        .transform(fill_defaults)
        .transform(total_submitted_charge)
        .transform(total_medicare_payment)
        .transform(payment_ratio)
        .transform(copy_partition_keys)
    )


def clean_claims(raw_claims: DataFrame) -> DataFrame:
    """Return valid rows in the clean schema. Requires no shuffle and supports streaming input."""
    return filter_valid_claims(standardize(raw_claims))


def rejected_claims(raw_claims: DataFrame) -> DataFrame:
    """Return invalid raw rows unchanged, plus a comma-separated list of rejection `reasons`."""
    charge = col("avg_submitted_charge")
    services = col("total_services")
    beneficiaries = col("total_beneficiaries")
    reasons = concat_ws(
        ",",
        when(charge.isNull(), "charge_null"),
        when(charge <= 0, "charge_not_positive"),
        when(services.isNull(), "services_null"),
        when(services <= 0, "services_not_positive"),
        when(beneficiaries.isNull(), "beneficiaries_null"),
        when(
            beneficiaries < MIN_BENEFICIARIES,
            f"beneficiaries_below_{MIN_BENEFICIARIES}",
        ),
    )
    rejected = (
        rename_columns(raw_claims).where(~is_valid()).withColumn("reasons", reasons)
    )
    return rename_columns(rejected, _RAW_NAMES)
