"""Schemas and reader for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimforge.sources.tables import table_path

TEXT_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table from Parquet using its declared schema."""
    return spark.read.schema(TEXT_TABLES[name]).parquet(table_path(data_dir, name))
