"""Ingestion checks and processed zone queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.sources import csv_lines, page_checks, zone
from claimforge.sources.parquet import parquet_sink
from claimforge.sources.tables import read_clean_claims, read_table
from claimforge.storage import resolve_output_dir


def api_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each pull from the paged source for completeness."""
    return page_checks.audit_pulls(read_table(spark, data_dir, "api_pages"))


def api_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges to refetch, so that incomplete pulls can resume without restarting."""
    return page_checks.refetch_plan(read_table(spark, data_dir, "api_pages"))


def api_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: fields that the paged source added, dropped or renamed."""
    return page_checks.field_drift(read_table(spark, data_dir, "api_pages"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed file's header with the declared columns."""
    return csv_lines.check_headers(read_table(spark, data_dir, "csv_lines"))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed column's type and flag types that would corrupt code values."""
    return csv_lines.infer_column_types(read_table(spark, data_dir, "csv_lines"))


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed files as typed raw claims, regardless of their column order."""
    return csv_lines.typed_records(read_table(spark, data_dir, "csv_lines"))


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that fail schema validation, with the reason and original text."""
    invalid_lines = csv_lines.faulty_lines(read_table(spark, data_dir, "csv_lines"))
    return parquet_sink(
        invalid_lines, resolve_output_dir(spark, output, "csv_quarantine")
    )


def processed_partition_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the processed zone and return its partition manifest."""
    processed_zone = zone.ProcessedZone(
        spark, resolve_output_dir(spark, output, "processed")
    )
    processed_zone.overwrite(read_clean_claims(spark, data_dir))
    return processed_zone.manifest()


def processed_slice_read(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Overwrite the processed zone and read back one state, by default the most frequent."""
    clean_claims = read_clean_claims(spark, data_dir)
    processed_zone = zone.ProcessedZone(
        spark, resolve_output_dir(spark, output, "processed")
    )
    processed_zone.overwrite(clean_claims)
    return processed_zone.read_state(
        state or zone.get_most_frequent_state(clean_claims)
    )
