"""Change logs, dimension history and point-in-time reports derived from revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    struct,
    when,
    zeroifnull,
)

from claimforge.functions.dates import utc_quarter
from claimforge.functions.money import sum_money
from claimforge.operators.cleaning import filter_valid_claims
from claimforge.operators.ordered import OrderedGroups, row_number
from claimforge.operators.skew import skew_aware_join
from claimforge.revisions.latest import get_latest_revisions, with_contribution
from claimforge.schema import CLAIM_KEY, REVISION_ORDER
from claimforge.storage import materialize

TRACKED_ATTRIBUTES = ["address", "city", "state", "provider_type"]


def change_log(clean_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Classify each revision as an insert, update, delete or no-op, with before and after payments.

    A claim's first revision replaces all its rows in the extract. Each later revision replaces
    the previous one.
    """
    contributions = (
        with_contribution(revisions)
        .dropna(subset=CLAIM_KEY)
        .select(*CLAIM_KEY, *REVISION_ORDER, "claim_rows", "payment")
        .distinct()
    )
    claims = OrderedGroups.of(contributions, CLAIM_KEY, REVISION_ORDER)
    with_previous = claims.scan(
        previous=claims.previous(struct("claim_rows", "payment"))
    ).result()
    baseline_agg = struct(
        count("*").alias("claim_rows"),
        sum_money("total_medicare_payment").alias("payment"),
    )
    baseline = clean_df.groupBy(*CLAIM_KEY).agg(baseline_agg.alias("original"))

    prior_version = coalesce("previous", "original")
    exists_before = zeroifnull(prior_version["claim_rows"]) > 0
    exists_after = col("claim_rows") > 0
    change_kind = (
        when(exists_before & exists_after, "update")
        .when(exists_after, "insert")
        .when(exists_before, "delete")
    )
    return skew_aware_join(
        with_previous, baseline, CLAIM_KEY, "left", sample_from=revisions
    ).select(
        "revision_id",
        "published_at",
        *CLAIM_KEY,
        change_kind.otherwise("none").alias("change_kind"),
        zeroifnull(prior_version["payment"]).cast("double").alias("payment_before"),
        col("payment").cast("double").alias("payment_after"),
    )


def provider_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per version of a provider's address and type."""
    tracked_attributes = struct(*TRACKED_ATTRIBUTES)
    snapshots = get_latest_revisions(
        filter_valid_claims(revisions).select(
            "provider_id", *REVISION_ORDER, *TRACKED_ATTRIBUTES
        ),
        ["provider_id", "published_at"],
    )
    providers = OrderedGroups.of(snapshots, ["provider_id"], ["published_at"])
    versions = (
        providers.scan(before=providers.previous(tracked_attributes))
        .where(~col("before").eqNullSafe(tracked_attributes))
        .scan(
            version_no=row_number(), valid_to=providers.following(col("published_at"))
        )
    )
    return versions.result().select(
        "provider_id",
        col("version_no").cast("int"),
        *TRACKED_ATTRIBUTES,
        col("published_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def revenue_as_of_quarters(clean_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute revenue by state as of the end of each UTC quarter with a published revision.

    Each claim version is valid for an interval of quarters. Rows are aggregated by state and
    interval before being exploded by quarter, so the claims are scanned only once.
    """
    with_quarter = with_contribution(revisions).withColumn(
        "since", utc_quarter("published_at")
    )
    latest_per_quarter = get_latest_revisions(
        with_quarter.select(
            *CLAIM_KEY, "since", *REVISION_ORDER, "state", "claim_rows", "payment"
        ),
        [*CLAIM_KEY, "since"],
    )
    # Window partitions stay small: a claim has at most one row per quarter, however often revised.
    next_quarter = lead("since").over(Window.partitionBy(*CLAIM_KEY).orderBy("since"))
    versions = materialize(latest_per_quarter.withColumn("until", next_quarter))
    first_revision_quarters = versions.groupBy(*CLAIM_KEY).agg(
        F.min("since").alias("until")
    )
    baseline = with_contribution(clean_df).select(
        *CLAIM_KEY, "state", "claim_rows", "payment"
    )

    interval_totals = (
        skew_aware_join(baseline, first_revision_quarters, CLAIM_KEY, "left")
        .unionByName(versions, allowMissingColumns=True)
        .where(col("claim_rows") > 0)
        .groupBy("state", "since", "until")
        .agg(F.sum("claim_rows").alias("claim_rows"), F.sum("payment").alias("payment"))
    )
    quarter = col("quarter_start")
    valid_from = col("since")
    valid_to = col("until")
    return (
        interval_totals.withColumn(
            "quarters", with_quarter.select(collect_set("since")).scalar()
        )
        .withColumn("quarter_start", explode("quarters"))
        .where(
            (valid_from.isNull() | (valid_from <= quarter))
            & (valid_to.isNull() | (quarter < valid_to))
        )
        .groupBy(quarter, "state")
        .agg(
            F.sum("claim_rows").alias("claim_rows"),
            F.sum("payment").cast("double").alias("total_payment"),
        )
    )
