"""Data drift monitoring for incoming claims, relative to the training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, count, count_if, log

from claimforge.functions.dates import utc_quarter
from claimforge.ml.examples import FEATURES, LABEL, training_set
from claimforge.operators.cleaning import filter_valid_claims
from claimforge.operators.quantiles import nearest_rank, values_at_ranks
from claimforge.session import materialize_small_df

BINS = 10
DRIFT_COLUMNS = [*FEATURES, LABEL]


def _unpivot_measures(examples: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    numeric_df = examples.select(
        *id_columns, *(col(name).cast("double") for name in DRIFT_COLUMNS)
    )
    return numeric_df.unpivot(list(id_columns), DRIFT_COLUMNS, "measure", "value")


def quarterly_drift(clean_claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of features and label by publication quarter.

    Bins are the exact deciles of the training data. Add-one smoothing prevents empty bins from
    making the PSI infinite.
    """
    baseline = _unpivot_measures(training_set(clean_claims))
    incoming = (
        training_set(filter_valid_claims(revisions), "revision_id", "published_at")
        .select(
            "revision_id",
            utc_quarter("published_at").alias("quarter_start"),
            *DRIFT_COLUMNS,
        )
        .distinct()
    )
    edge_ranks = {f"edge_{k}": nearest_rank(k, BINS) for k in range(1, BINS)}
    # One row per measure.
    edges = materialize_small_df(
        values_at_ranks(baseline, ["measure"], "value", edge_ranks)
    )
    bin_index = sum((col(edge) < col("value")).cast("int") for edge in edge_ranks)

    def compute_distribution(df: DataFrame, prefix: str, *keys: str) -> DataFrame:
        total = count("*")
        proportions = (
            (count_if(col("bin") == k) + 1) / (total + BINS) for k in range(BINS)
        )
        binned = df.join(broadcast(edges), "measure").withColumn("bin", bin_index)
        return binned.groupBy(*keys, "measure").agg(
            total.alias(f"{prefix}_rows"), array(*proportions).alias(f"{prefix}_shares")
        )

    def compute_psi_term(k: int) -> Column:
        actual = col("example_shares")[k]
        expected = col("base_shares")[k]
        return (actual - expected) * log(actual / expected)

    quarterly = compute_distribution(
        _unpivot_measures(incoming, ["quarter_start"]), "example", "quarter_start"
    )
    psi = sum(map(compute_psi_term, range(BINS))).alias("psi")
    return quarterly.join(compute_distribution(baseline, "base"), "measure").select(
        "quarter_start", "measure", "example_rows", psi
    )
