"""Reports that count, rank and compare providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    struct,
    when,
    zeroifnull,
)

from claimforge.functions.money import sum_money, share
from claimforge.operators.ordered import OrderedGroups, preceding_sum, row_number
from claimforge.operators.ranking import top_k_with_rank
from claimforge.operators.skew import skew_aware_join, materialize_for_size_stats
from claimforge.operators.star import per_provider
from claimforge.storage import materialize


def providers_by_type(providers: DataFrame) -> DataFrame:
    """Count providers, individuals and organizations per provider type."""
    counts = materialize_for_size_stats(
        providers.dropna(subset="provider_id")
        .groupBy("provider_type")
        .agg(
            count("*").alias("provider_count"),
            count_if(col("entity_code") == "I").alias("individual_count"),
            count_if(col("entity_code") == "O").alias("organization_count"),
        )
    )
    total_providers = counts.select(F.sum("provider_count")).scalar()
    return counts.withColumn("provider_share", share("provider_count", total_providers))


def top_providers_per_state(
    fact: DataFrame, providers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top k providers by total payment in each state."""
    totals = per_provider(
        fact, providers, sum_money("total_medicare_payment").alias("total_payment")
    )
    return top_k_with_rank(
        totals, "total_payment", "provider_id", k, per=["state"]
    ).select(
        "provider_id",
        "state",
        "rank_no",
        "provider_name",
        "provider_type",
        col("total_payment").cast("double"),
    )


def scorecard(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each provider's procedure count, revenue, top code and revenue rank in its type."""
    code_totals = fact.groupBy("provider_id", "hcpcs_code").agg(
        count("*").alias("rows"),
        zeroifnull(sum_money("total_medicare_payment")).alias("payment"),
    )
    dim_cols = ["provider_id", "provider_name", "state", "provider_type"]
    code = col("hcpcs_code")
    top_code = F.min(when(code.isNotNull(), struct(-col("payment"), code)))
    provider_stats = materialize(
        per_provider(
            code_totals,
            providers.select(*dim_cols),
            F.sum("rows").alias("claim_rows"),
            count(code).alias("procedure_count"),
            F.sum("payment").alias("total_payment"),
            top_code["hcpcs_code"].alias("main_code"),
        )
    )

    # Rank distinct totals rather than providers so that ties cannot skew a single task.
    rank_keys = ["provider_type", "total_payment"]
    tie_counts = (
        provider_stats.groupBy(*rank_keys)
        .count()
        .withColumn("descending", -col("total_payment"))
    )
    ranks = (
        OrderedGroups.of(tie_counts, ["provider_type"], ["descending"])
        .scan(better_paid=preceding_sum(col("count")))
        .result()
        .select(*rank_keys, (col("better_paid") + 1).alias("type_rank"))
    )
    return skew_aware_join(provider_stats, ranks, rank_keys, nulls_match=True).select(
        *dim_cols,
        "claim_rows",
        "procedure_count",
        col("total_payment").cast("double"),
        "main_code",
        "type_rank",
    )


def revenue_pareto(fact: DataFrame) -> DataFrame:
    """Rank providers with positive revenue, adding their cumulative revenue share and decile."""
    payment = col("total_payment")
    totals = materialize(
        fact.dropna(subset="provider_id")
        .groupBy("provider_id")
        .agg(sum_money("total_medicare_payment").alias("total_payment"))
        .where(payment > 0)
        .withColumn("descending", -payment)
    )
    ranked_df = (
        OrderedGroups.of(totals, [], ["descending", "provider_id"])
        .scan(rank_no=row_number(), paid_before=preceding_sum(payment))
        .result()
    )
    running_total = col("paid_before") + payment
    provider_count = totals.select(count("*")).scalar()
    decile_index = call_function("div", 10 * (col("rank_no") - 1), provider_count)
    return ranked_df.select(
        "provider_id",
        "rank_no",
        payment.cast("double"),
        running_total.cast("double").alias("running_payment"),
        share(running_total, totals.select(F.sum(payment)).scalar()).alias(
            "running_share"
        ),
        (decile_index + 1).cast("int").alias("decile"),
    )


def case_mix_index(clean_df: DataFrame) -> DataFrame:
    """Compute each provider's ratio of actual to expected payment for its service mix.

    Expected payment uses the service-weighted average per procedure code and place of service.
    """
    rate_keys = ["hcpcs_code", "place_of_service"]
    services = col("total_services")
    payment = col("avg_medicare_payment")
    claims = (
        clean_df.where(payment > 0)
        .dropna(subset=["provider_id", "hcpcs_code"])
        .select("provider_id", *rate_keys, services, (services * payment).alias("paid"))
    )
    rates = claims.groupBy(*rate_keys).agg(
        (F.sum("paid") / F.sum(services)).alias("rate")
    )
    return (
        skew_aware_join(
            claims, materialize_for_size_stats(rates), rate_keys, nulls_match=True
        )
        .groupBy("provider_id")
        .agg(
            count("*").alias("claim_rows"),
            F.sum("paid").alias("actual_payment"),
            F.sum(services * col("rate")).alias("expected_payment"),
        )
        .withColumn("payment_index", share("actual_payment", "expected_payment"))
    )
