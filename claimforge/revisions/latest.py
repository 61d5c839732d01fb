"""Resolve the latest revision of each claim.

A revision fully replaces one claim, keyed by provider, procedure and place of service. Revisions
with a null in any key column are ignored. Ordering uses publication time, never arrival time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when, zeroifnull

from claimforge.functions.money import to_money
from claimforge.operators.cleaning import is_valid
from claimforge.schema import CLAIM_KEY, REVISION_ORDER


def get_latest_revisions(
    revisions: DataFrame, key_columns: Sequence[str] = CLAIM_KEY
) -> DataFrame:
    """Return the latest published row per key, dropping rows with a null in any key column.

    Partial aggregation deduplicates rows within each task before the shuffle.
    """
    order_columns = [name for name in REVISION_ORDER if name not in key_columns]
    value_columns = [
        name for name in revisions.columns if name not in (*key_columns, *order_columns)
    ]
    latest = F.max(struct(*order_columns, *value_columns)).alias("newest")
    deduplicated = (
        revisions.dropna(subset=list(key_columns)).groupBy(*key_columns).agg(latest)
    )
    return deduplicated.select(*key_columns, "newest.*").select(*revisions.columns)


def as_baseline_revisions(claims: DataFrame) -> DataFrame:
    """Add null version columns to extract rows so that they sort before every revision."""
    return claims.withColumns(
        {
            "published_at": lit(None).cast("timestamp"),
            "revision_id": lit(None).cast("long"),
        }
    )


def with_contribution(claims: DataFrame) -> DataFrame:
    """Add the report measures `claim_rows` and `payment` (decimal), both 0 for invalid rows."""
    payment = zeroifnull(when(is_valid(), to_money("total_medicare_payment")))
    return claims.withColumns(
        {"claim_rows": is_valid().cast("long"), "payment": payment}
    )
