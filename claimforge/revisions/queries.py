"""Entry points that run the revision jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.revisions import history, merge
from claimforge.sources.parquet import parquet_sink
from claimforge.sources.tables import read_clean_claims, read_revisions
from claimforge.sources.zone import ProcessedZone
from claimforge.storage import resolve_output_dir


def upsert_fact_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the fact table from the extract, merge the revisions and return the current facts."""
    path = resolve_output_dir(spark, output, "revised_facts")
    facts = merge.store_facts(read_clean_claims(spark, data_dir), path)
    merge.merge_into_facts(facts, read_revisions(spark, data_dir))
    return merge.read_current_facts(facts)


def rewrite_changed_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the processed zone, then rewrite only the partitions affected by the revisions."""
    zone = ProcessedZone(spark, resolve_output_dir(spark, output, "processed"))
    zone.overwrite(read_clean_claims(spark, data_dir))
    return merge.merge_into_zone(zone, read_revisions(spark, data_dir))


def revision_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision's effect on the fact table and on revenue."""
    return history.change_log(
        read_clean_claims(spark, data_dir), read_revisions(spark, data_dir)
    )


def provider_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of provider address and type, which a full reload would lose."""
    versions = history.provider_history(read_revisions(spark, data_dir))
    return parquet_sink(versions, resolve_output_dir(spark, output, "provider_history"))


def revenue_as_of_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time revenue by state for each quarterly refresh."""
    clean_df = read_clean_claims(spark, data_dir)
    revisions = read_revisions(spark, data_dir)
    return history.revenue_as_of_quarters(clean_df, revisions)
