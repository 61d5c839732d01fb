"""Entry points that run the streaming jobs over all available input in a data directory.

Each job stores its table and checkpoint under `output`. A rerun with the same `output` resumes
from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from claimforge import storage
from claimforge.ml.examples import cached_split, training_set
from claimforge.ml.models import linear_regression, save_model
from claimforge.ml.tracking import new_id
from claimforge.sources.parquet import read_parquet_or_empty
from claimforge.sources.tables import read_clean_claims, read_star, stream_table
from claimforge.streaming import claims, upserts
from claimforge.streaming.ledger import RevenueLedger


def _get_stream_paths(
    spark: SparkSession, output: str | None, name: str
) -> tuple[str, str]:
    table_path = storage.resolve_output_dir(spark, output, name)
    return table_path, f"{table_path}_checkpoint"


def _get_or_train_model_path(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Return the active linear model's path under `folder`, training one if none is recorded."""
    metadata_path = f"{folder}/in_use.json"
    if not storage.exists(spark, metadata_path):
        model_id = new_id()
        with cached_split(training_set(read_clean_claims(spark, data_dir))) as split:
            save_model(linear_regression(split.train), f"{folder}/{model_id}")
        storage.write_note(spark, metadata_path, model_id)
    return f"{folder}/{storage.read_metadata_file(spark, metadata_path)}"


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest API pages as they are fetched. A refetched page replaces its previous version."""
    table_path, checkpoint = _get_stream_paths(spark, output, "landed_pages")
    responses = stream_table(spark, data_dir, "api_pages")
    upserts.land_pages(responses, table_path, checkpoint).awaitTermination()
    return upserts.landed_pages(spark, table_path)


def stream_clean_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming claims and append each exactly once."""
    table_path, checkpoint = _get_stream_paths(spark, output, "clean_revisions")
    revisions = stream_table(spark, data_dir, "claim_revisions")
    claims.append_clean_claims(revisions, table_path, checkpoint).awaitTermination()
    return read_parquet_or_empty(spark, table_path, claims.CLEAN_REVISIONS)


def stream_provider_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert into the provider dimension. Late-arriving rows never overwrite newer ones."""
    table_path, checkpoint = _get_stream_paths(spark, output, "current_providers")
    providers = read_star(spark, data_dir).dim_provider
    revisions = stream_table(spark, data_dir, "claim_revisions")
    upserts.upsert_providers(
        providers, revisions, table_path, checkpoint
    ).awaitTermination()
    return upserts.current_providers(spark, table_path)


def stream_revenue_by_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update revenue by state as claims are added, restated or moved between states."""
    table_path, checkpoint = _get_stream_paths(spark, output, "revenue_ledger")
    ledger = RevenueLedger(spark, table_path)
    revisions = stream_table(spark, data_dir, "claim_revisions")
    ledger.follow(
        read_clean_claims(spark, data_dir), revisions, checkpoint
    ).awaitTermination()
    return ledger.totals()


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate incoming claims by publication day: volume, rejects, late rows and payments."""
    table_path, checkpoint = _get_stream_paths(spark, output, "daily_intake")
    revisions = stream_table(spark, data_dir, "claim_revisions")
    claims.count_daily_intake(revisions, table_path, checkpoint).awaitTermination()
    return claims.daily_intake(spark, table_path)


def stream_score_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the payment of each incoming claim with a linear model saved on the first run."""
    table_path, checkpoint = _get_stream_paths(spark, output, "scored_revisions")
    model_path = _get_or_train_model_path(spark, data_dir, f"{table_path}_model")
    revisions = stream_table(spark, data_dir, "claim_revisions")
    claims.append_scores(
        revisions, model_path, table_path, checkpoint
    ).awaitTermination()
    return read_parquet_or_empty(spark, table_path, claims.SCORED_REVISIONS)
