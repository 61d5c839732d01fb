"""Revenue by provider type and state, computed from the star schema.

All of a provider's payments are attributed to its type and state in the provider dimension. Fact
rows without a matching provider are excluded. Facts are aggregated per provider before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping_id, lit, when

from claimforge.functions.money import to_money, sum_money, share
from claimforge.functions.text import json_object, truncate_label
from claimforge.operators.cleaning import total_from_average
from claimforge.operators.ranking import top_k_with_rank, top
from claimforge.operators.star import per_provider, star_join
from claimforge.session import materialize_small_df
from claimforge.sources.json_records import write_json_records

DASHBOARD_REPORTS = ("provider_type", "state")

DRUG_SHARE_SQL = """
WITH per_provider AS (
    SELECT
        fact.provider_id,
        sum(CAST(fact.total_medicare_payment AS DECIMAL(38, 2))) AS payment,
        sum(CAST(fact.total_medicare_payment AS DECIMAL(38, 2)))
            FILTER (WHERE drug.hcpcs_code IS NOT NULL) AS drug_payment
    FROM fact_claims AS fact
    LEFT JOIN dim_procedure AS drug
        ON drug.hcpcs_code = fact.hcpcs_code AND drug.drug_indicator = 'Y'
    GROUP BY fact.provider_id
),
per_type AS (
    SELECT
        provider_type,
        CAST(coalesce(sum(payment), 0) AS DOUBLE) AS total_payment,
        CAST(coalesce(sum(drug_payment), 0) AS DOUBLE) AS drug_payment
    FROM per_provider JOIN dim_provider USING (provider_id)
    GROUP BY provider_type
)
SELECT *, try_divide(drug_payment, total_payment) AS drug_share FROM per_type
"""


def _payments_by(fact: DataFrame, providers: DataFrame, *attributes: str) -> DataFrame:
    """Sum payments into a decimal `total_payment`, grouped by the given provider attributes."""
    totals = per_provider(
        fact, providers, sum_money("total_medicare_payment").alias("payment")
    )
    return totals.groupBy(*attributes).agg(F.sum("payment").alias("total_payment"))


def _top_k_by_payment(
    fact: DataFrame, providers: DataFrame, attribute: str, k: int
) -> DataFrame:
    top_groups = top(
        _payments_by(fact, providers, attribute), "total_payment", attribute, k
    )
    return top_groups.select(attribute, col("total_payment").cast("double"))


def top_provider_types(fact: DataFrame, providers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k provider types by total payment, in rank order."""
    return _top_k_by_payment(fact, providers, "provider_type", k)


def top_states(fact: DataFrame, providers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k states by total payment, in rank order."""
    return _top_k_by_payment(fact, providers, "state", k)


def dashboard_feed(fact: DataFrame, providers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k provider types and states, with chart labels and JSON records.

    Both rankings are computed in a single scan of the fact table.
    """
    totals = (
        _payments_by(fact, providers, *DASHBOARD_REPORTS)
        .unpivot("total_payment", list(DASHBOARD_REPORTS), "report", "group_value")
        .groupBy("report", "group_value")
        .agg(F.sum("total_payment").alias("total_payment"))
    )
    value = col("group_value")
    payment = col("total_payment").cast("double")
    is_type_report = col("report") == "provider_type"
    type_json, state_json = (
        json_object(value.alias(report), payment.alias("total_payment"))
        for report in DASHBOARD_REPORTS
    )
    return top_k_with_rank(
        totals, "total_payment", "group_value", k, per=["report"]
    ).select(
        "report",
        "rank_no",
        value,
        when(is_type_report, truncate_label(value)).otherwise(value).alias("label"),
        payment,
        when(is_type_report, type_json).otherwise(state_json).alias("json_record"),
    )


def publish_dashboard(
    fact: DataFrame, providers: DataFrame, path: str, k: int = 10
) -> DataFrame:
    """Overwrite each report's JSON records under `path`, in rank order, and return the feed."""
    feed = materialize_small_df(dashboard_feed(fact, providers, k))
    for report in DASHBOARD_REPORTS:
        ranked_df = feed.where(col("report") == report).orderBy("rank_no").limit(k)
        records = ranked_df.select(col("group_value").alias(report), "total_payment")
        write_json_records(records, f"{path}/{report}")
    return feed


def revenue_by_provider_type(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Return total submitted, allowed and paid amounts per provider type."""
    amounts = {
        "total_submitted": col("total_submitted_charge"),
        "total_allowed": total_from_average("avg_medicare_allowed"),
        "total_payment": col("total_medicare_payment"),
    }
    sum_exprs = (sum_money(amount).alias(name) for name, amount in amounts.items())
    return (
        per_provider(fact, providers, count("*").alias("claim_rows"), *sum_exprs)
        .groupBy("provider_type")
        .agg(
            F.sum("claim_rows").alias("claim_rows"),
            *(F.sum(name).cast("double").alias(name) for name in amounts),
        )
        .withColumn("paid_share", share("total_payment", "total_submitted"))
    )


def revenue_by_state(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each state's revenue and its ratio to geographically standardized amounts."""
    amounts = fact.select(
        "provider_id",
        to_money("total_medicare_payment").alias("payment"),
        to_money(total_from_average("avg_standardized_amount")).alias("standardized"),
    )
    has_both_amounts = col("payment").isNotNull() & col("standardized").isNotNull()
    totals = per_provider(
        amounts,
        providers,
        F.sum("payment").alias("paid"),
        F.sum(when(has_both_amounts, col("payment"))).alias("compared_paid"),
        F.sum(when(has_both_amounts, col("standardized"))).alias(
            "compared_standardized"
        ),
    )
    return totals.groupBy("state").agg(
        count("*").alias("provider_count"),
        F.sum("paid").cast("double").alias("total_payment"),
        share(F.sum("compared_paid"), F.sum("compared_standardized")).alias(
            "payment_index"
        ),
    )


def payments_by_code(
    fact: DataFrame, providers: DataFrame, *attributes: str
) -> DataFrame:
    """Return `claim_rows` and decimal `total_payment` by provider attributes and procedure code."""
    claims = star_join(
        fact.select("provider_id", "hcpcs_code", "total_medicare_payment"),
        providers.select("provider_id", *attributes),
    )
    return claims.groupBy(*attributes, "hcpcs_code").agg(
        count("*").alias("claim_rows"),
        sum_money("total_medicare_payment").alias("total_payment"),
    )


def revenue_cube(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Aggregate revenue by provider type and state, with all subtotals.

    The `grain` column distinguishes subtotal rows from groups with null keys.
    """
    dims = ["provider_type", "state"]
    provider_counts = (
        providers.dropna(subset="provider_id")
        .groupBy(*dims)
        .agg(count("*").alias("providers"))
    )
    grain = lit(["type_state", "type", "state", "all"])[grouping_id().cast("int")]
    # `cube` replicates its input per grouping set, so pre-aggregate by type, state and code.
    return (
        payments_by_code(fact, providers, *dims)
        .unionByName(provider_counts, allowMissingColumns=True)
        .cube(*dims)
        .agg(
            grain.alias("grain"),
            F.sum("claim_rows").alias("claim_rows"),
            F.sum("providers").alias("provider_count"),
            count_distinct("hcpcs_code").alias("procedure_count"),
            F.sum("total_payment").cast("double").alias("total_payment"),
        )
        .select(
            "grain",
            *dims,
            "claim_rows",
            "provider_count",
            "procedure_count",
            "total_payment",
        )
    )
