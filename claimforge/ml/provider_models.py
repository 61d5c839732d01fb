"""Provider-level models: charge effects and segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, log, stddev_pop

from claimforge.ml.examples import SEED
from claimforge.ml.models import assemble_features
from claimforge.operators.skew import skew_aware_join
from claimforge.session import parallelism
from claimforge.storage import materialize

# A log feature with a standard deviation below this is constant apart from rounding error.
MIN_SPREAD = 1e-12


def fit_charge_effects(fact: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each provider's price level, controlling for procedure mix.

    Models the log charge as a provider effect plus a code effect, fitted by alternating means.
    A `charge_factor` of 1 is typical. Claims are pre-aggregated by provider and code and stay
    partitioned by provider, so each iteration shuffles only per-code sums.
    """
    provider_code_totals = (
        fact.dropna(subset=["provider_id", "hcpcs_code"])
        .groupBy("provider_id", "hcpcs_code")
        .agg(
            count("*").alias("rows"),
            F.sum(log("avg_submitted_charge")).alias("log_sum"),
        )
        .repartition(parallelism(fact.sparkSession), "provider_id")
        .sortWithinPartitions("provider_id")
        .cache()
    )

    def mean_residual(effect: Column) -> Column:
        return F.sum(col("log_sum") - col("rows") * effect) / F.sum("rows")

    try:
        with_effects = provider_code_totals.withColumn("provider_effect", lit(0.0))
        for _ in range(num_iterations):
            code_effect = mean_residual(col("provider_effect")).alias("code_effect")
            code_effects = materialize(
                with_effects.groupBy("hcpcs_code").agg(code_effect)
            )
            provider_effects = (
                skew_aware_join(provider_code_totals, code_effects, ["hcpcs_code"])
                .groupBy("provider_id")
                .agg(
                    F.sum("rows").alias("claim_rows"),
                    mean_residual(col("code_effect")).alias("provider_effect"),
                )
            )
            with_effects = provider_code_totals.join(
                provider_effects.hint("merge"), "provider_id"
            )
        charge_factor = exp("provider_effect").alias("charge_factor")
        return materialize(
            provider_effects.select("provider_id", "claim_rows", charge_factor)
        )
    finally:
        provider_code_totals.unpersist()


def cluster_providers(fact: DataFrame, k: int = 8, seed: int = SEED) -> DataFrame:
    """Cluster providers with k-means on standardized logs of claim count, volume and price."""
    services = col("total_services")
    profiles = materialize(
        fact.dropna(subset="provider_id")
        .groupBy("provider_id")
        .agg(
            count("*").alias("claim_rows"),
            F.sum(services).alias("total_services"),
            (F.sum(services * col("avg_submitted_charge")) / F.sum(services)).alias(
                "charge_per_service"
            ),
        )
    )
    log_features = [
        log(name) for name in ("claim_rows", "total_services", "charge_per_service")
    ]
    means, stddevs = profiles.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    scaled_features = {
        f"axis_{i}": (feature - mean) / stddev
        for i, (feature, mean, stddev) in enumerate(zip(log_features, means, stddevs))
        if stddev and stddev > MIN_SPREAD
    }
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    assembled = assemble_features(list(scaled_features)).transform(
        profiles.withColumns(scaled_features)
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment").fit(
        assembled
    )
    return model.transform(assembled).select(*profiles.columns, "segment")
