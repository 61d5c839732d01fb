"""Entry points that run each report against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators.cleaning import rename_columns
from claimforge.operators.skew import materialize_for_size_stats
from claimforge.reports import distributions, procedures, providers, quality, revenue
from claimforge.sources.parquet import parquet_sink
from claimforge.sources.tables import read_clean_claims, read_star, read_table
from claimforge.sources.warehouse import run_sql_query
from claimforge.storage import resolve_output_dir


def top_provider_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 provider types by total payment."""
    star = read_star(spark, data_dir)
    return revenue.top_provider_types(star.fact_claims, star.dim_provider)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 states by total payment."""
    star = read_star(spark, data_dir)
    return revenue.top_states(star.fact_claims, star.dim_provider)


def dashboard_json_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top 10 provider types and states as JSON and return them with chart labels."""
    star = read_star(spark, data_dir)
    path = resolve_output_dir(spark, output, "dashboard")
    return revenue.publish_dashboard(star.fact_claims, star.dim_provider, path)


def revenue_by_provider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total submitted, allowed and paid amounts per provider type."""
    star = read_star(spark, data_dir)
    return revenue.revenue_by_provider_type(star.fact_claims, star.dim_provider)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's revenue and its ratio to geographically standardized amounts."""
    star = read_star(spark, data_dir)
    return revenue.revenue_by_state(star.fact_claims, star.dim_provider)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by provider type and state, with all subtotals for drill-down."""
    star = read_star(spark, data_dir)
    return revenue.revenue_cube(star.fact_claims, star.dim_provider)


def drug_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each provider type's revenue that comes from drugs, using SQL."""
    star = read_star(spark, data_dir)
    star = star._replace(dim_procedure=materialize_for_size_stats(star.dim_procedure))
    return run_sql_query(star, revenue.DRUG_SHARE_SQL)


def providers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per provider type."""
    return providers.providers_by_type(read_star(spark, data_dir).dim_provider)


def top_providers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 providers by total payment in each state."""
    star = read_star(spark, data_dir)
    return providers.top_providers_per_state(star.fact_claims, star.dim_provider)


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's procedure count, revenue, top code and revenue rank in its type."""
    star = read_star(spark, data_dir)
    return providers.scorecard(star.fact_claims, star.dim_provider)


def provider_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by revenue, with their cumulative share of the total."""
    return providers.revenue_pareto(read_clean_claims(spark, data_dir))


def provider_case_mix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's revenue with the average payment for the same services."""
    return providers.case_mix_index(read_clean_claims(spark, data_dir))


def top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 procedures by total payment."""
    star = read_star(spark, data_dir)
    return procedures.top_procedures(star.fact_claims, star.dim_procedure)


def top_procedures_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 procedures by total payment for each provider type."""
    star = read_star(spark, data_dir)
    return procedures.top_procedures_per_type(star.fact_claims, star.dim_provider)


def procedure_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact charge percentiles and the median payment for each procedure."""
    return procedures.price_percentiles(read_clean_claims(spark, data_dir))


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose charge is a high outlier for the procedure and place of service."""
    return procedures.charge_outliers(read_clean_claims(spark, data_dir))


def facility_office_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare facility and office payments for each procedure."""
    return procedures.facility_office_gap(read_clean_claims(spark, data_dir))


def procedure_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provider market concentration by service volume per state and procedure."""
    return procedures.market_concentration(read_clean_claims(spark, data_dir))


def co_billed_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedure pairs co-billed by at least five providers."""
    return procedures.co_billed_procedures(read_clean_claims(spark, data_dir))


def frequent_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent procedure codes in the raw extract."""
    return procedures.frequent_procedures(
        rename_columns(read_table(spark, data_dir, "raw_claims"))
    )


def payment_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per provider type in 10% buckets of the payment-to-charge ratio."""
    return distributions.payment_ratio_histogram(read_clean_claims(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between fact measures to select features and detect label leakage."""
    return distributions.measure_correlations(read_clean_claims(spark, data_dir))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment quantiles per provider type, including the upper tail."""
    return distributions.payment_quantiles(read_clean_claims(spark, data_dir))


def approx_provider_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write provider sketches per procedure and state, then merge them into distinct estimates."""
    sketches = distributions.build_provider_sketches(read_clean_claims(spark, data_dir))
    stored_sketches = parquet_sink(
        sketches, resolve_output_dir(spark, output, "provider_reach")
    )
    return distributions.provider_reach(stored_sketches)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers and codes with conflicting attribute values that the dimensions discard."""
    return quality.dimension_conflicts(read_clean_claims(spark, data_dir))


def repeated_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate claim keys and the revenue added by exact duplicates."""
    return quality.find_duplicate_claims(read_table(spark, data_dir, "raw_claims"))


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the extract's row counts and payment totals across pipeline stages."""
    return quality.reconciliation(read_table(spark, data_dir, "raw_claims"))


def claim_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per provider type that pass validation but violate consistency rules."""
    return quality.consistency_checks(read_clean_claims(spark, data_dir))
