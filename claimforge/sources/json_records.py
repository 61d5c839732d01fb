"""Export result tables as JSON records for dashboards."""

from pyspark.sql import DataFrame

from claimforge.functions.text import json_object


def json_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a `json_record` keyed by column name, including null fields."""
    return df.select(json_object("*").alias("json_record"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Overwrite `path` with JSON Lines output, preserving any sort order across part files."""
    json_records(df).write.mode("overwrite").text(path)
