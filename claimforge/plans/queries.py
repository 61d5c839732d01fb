"""Batch jobs over the tables in a data directory. Each job writes under `output`."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from claimforge.ml.tracking import RunStore
from claimforge.plans import steps
from claimforge.plans.refresh import Refresh
from claimforge.session import run_concurrently
from claimforge.sources.csv_files import land_raw_csv, read_raw_text
from claimforge.sources.json_records import json_records
from claimforge.sources.parquet import parquet_sink
from claimforge.sources.tables import read_star, read_table
from claimforge.sources.warehouse import Warehouse, run_sql_query
from claimforge.storage import resolve_output_dir

PAYMENTS_BY_ENTITY_AND_DRUG = """
SELECT
    provider.state,
    provider.entity_code,
    code.drug_indicator,
    count(*) AS claim_rows,
    CAST(sum(CAST(fact.total_medicare_payment AS DECIMAL(38, 2))) AS DOUBLE) AS total_payment
FROM fact_claims AS fact
JOIN dim_provider AS provider USING (provider_id)
JOIN dim_procedure AS code USING (hcpcs_code)
GROUP BY ALL
"""


def _get_database_name(output: str) -> str:
    """Derive a database name from the output path so runs don't overwrite each other's tables."""
    return f"claims_{hashlib.sha256(output.encode()).hexdigest()[:12]}"


def _curate_and_load(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Warehouse, DataFrame]:
    curated_dir, warehouse_dir = (
        resolve_output_dir(spark, output, name) for name in ("curated", "warehouse")
    )
    tables = read_star(spark, data_dir)._asdict()
    run_concurrently(
        spark, lambda name: parquet_sink(tables[name], f"{curated_dir}/{name}"), tables
    )
    warehouse = Warehouse(spark, _get_database_name(warehouse_dir), warehouse_dir)
    return warehouse, steps.load(curated_dir, warehouse)


def ingest_claim_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records from the logged API pages to the raw zone as CSV and read them back."""
    raw_dir = resolve_output_dir(spark, output, "raw")
    steps.ingest(spark, read_table(spark, data_dir, "api_pages"), raw_dir)
    return read_raw_text(spark, raw_dir)


def transform_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the extract through the raw, processed and curated zones and return the wide table."""
    raw_dir, processed_dir, curated_dir = (
        resolve_output_dir(spark, output, zone) for zone in steps.ZONES
    )
    land_raw_csv(read_table(spark, data_dir, "raw_claims"), raw_dir)
    return steps.transform(spark, raw_dir, processed_dir, curated_dir)


def load_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the curated star schema, load it into the catalog and return the load report."""
    _, report_df = _curate_and_load(spark, data_dir, output)
    return report_df


def adhoc_star_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    text: str = PAYMENTS_BY_ENTITY_AND_DRUG,
    as_json: bool = False,
) -> DataFrame:
    """Load the star schema and run a SQL query on it, returning a table or JSON records."""
    warehouse, _ = _curate_and_load(spark, data_dir, output)
    result_df = run_sql_query(warehouse.star(), text)
    return json_records(result_df) if as_json else result_df


def train_payment_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, evaluate, log and save the three payment models."""
    store = RunStore(spark, resolve_output_dir(spark, output, "tracking"))
    return steps.train(read_star(spark, data_dir).fact_claims, store)


def score_with_best_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the three models, reload the best one and write its prediction for each fact row."""
    fact_df = read_star(spark, data_dir).fact_claims
    store = RunStore(spark, resolve_output_dir(spark, output, "tracking"))
    steps.train(fact_df, store)
    return steps.score(
        fact_df, store, resolve_output_dir(spark, output, "scored_claims")
    )


def full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from API pages to warehouse tables and tracked models."""
    root = resolve_output_dir(spark, output, "refresh")
    responses_df = read_table(spark, data_dir, "api_pages")
    return Refresh(
        spark, responses_df, root, _get_database_name(root), retry_delay_seconds=5
    ).run()
