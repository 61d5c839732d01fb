"""Distributions and correlations of the measures in cleaned claims."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from claimforge.functions.money import share
from claimforge.operators.quantiles import nearest_rank, values_at_ranks
from claimforge.schema import SOURCE_MEASURES

PAYMENT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}

# 2**12 registers give a standard error of 1.6% and use at most 4 KB per sketch.
HLL_PRECISION_BITS = 12


def payment_ratio_histogram(clean_df: DataFrame) -> DataFrame:
    """Count claims per provider type in 10% buckets of the payment-to-charge ratio.

    Bucket -1 holds negative ratios, and bucket 10 holds ratios of 1 or more.
    """
    ratio = col("payment_ratio")
    bucket = when(ratio < 0, -1).when(ratio >= 1, 10).otherwise(floor(ratio * 10))
    histogram = clean_df.groupBy("provider_type", bucket.cast("int").alias("band")).agg(
        count("*").alias("claim_rows"), F.sum("total_services").alias("total_services")
    )
    type_row_count = F.sum("claim_rows").over(Window.partitionBy("provider_type"))
    return histogram.withColumn("row_share", share("claim_rows", type_row_count))


def measure_correlations(fact: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of source measures, excluding nulls pairwise."""
    pairs = list(combinations(sorted(SOURCE_MEASURES), 2))
    cols = {name: col(name).cast("double") for name in SOURCE_MEASURES}
    pair_values = array(
        *(struct(cols[a].alias("a"), cols[b].alias("b")) for a, b in pairs)
    )
    pair_names = lit(list(map(list, pairs)))[col("pair")]
    # `corr` raises on a constant column, and floating-point error can mask zero variance.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    pair_stats = (
        fact.select(posexplode(pair_values).alias("pair", "values"))
        .select("pair", "values.*")
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_rows"),
            when(both_vary, correlation).alias("correlation"),
        )
    )
    all_pairs = fact.sparkSession.range(len(pairs)).select(
        col("id").cast("int").alias("pair")
    )
    return all_pairs.join(pair_stats, "pair", "left").select(
        pair_names[0].alias("measure_a"),
        pair_names[1].alias("measure_b"),
        zeroifnull("pair_rows").alias("pair_rows"),
        "correlation",
    )


def payment_quantiles(clean_df: DataFrame) -> DataFrame:
    """Compute nearest-rank payment quantiles per provider type.

    Uses histograms, whose buckets are merged across many tasks. Spark's quantile sketch would
    shuffle a large aggregation buffer from every input split to a single task per provider type.
    """
    ranks = {
        name: nearest_rank(round(100 * p), 100) for name, p in PAYMENT_QUANTILES.items()
    }
    quantiles = values_at_ranks(
        clean_df, ["provider_type"], "avg_medicare_payment", ranks
    )
    return quantiles.withColumnRenamed("value_count", "claim_rows")


def build_provider_sketches(clean_df: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of provider IDs per procedure and state."""
    return (
        clean_df.dropna(subset=["provider_id", "hcpcs_code", "state"])
        .groupBy("hcpcs_code", "state")
        .agg(
            count("*").alias("claim_rows"),
            hll_sketch_agg("provider_id", HLL_PRECISION_BITS).alias("providers"),
        )
    )


def provider_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct providers per procedure and state, with all subtotals, from sketches alone.

    Sketches from multiple extracts can be combined without double-counting providers.
    """
    grain = lit(["code_state", "code", "state", "all"])[grouping_id().cast("int")]
    return (
        sketches.cube("hcpcs_code", "state")
        .agg(
            grain.alias("grain"),
            F.sum("claim_rows").alias("claim_rows"),
            hll_sketch_estimate(hll_union_agg("providers")).alias("approx_providers"),
        )
        .select("grain", "hcpcs_code", "state", "claim_rows", "approx_providers")
    )
