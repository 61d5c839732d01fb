"""Read and write the raw zone: UTF-8 CSV files with a header and quotes escaped by doubling."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from claimforge.functions.text import parse_as
from claimforge.schema import CLEAN_NAMES, RAW_CLAIMS, SOURCE_FIELDS
from claimforge.sources.parquet import SchemaMismatchError

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, the reader drops a NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def land_raw_csv(raw: DataFrame, path: str) -> int:
    """Overwrite `path` with raw claims under their source column names and return the row count."""
    observation = Observation()
    renamed = raw.select(
        *(col(field.name).alias(field.spelling) for field in SOURCE_FIELDS)
    )
    observed = renamed.observe(observation, count("*").alias("rows"))
    writer = observed.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")
    return observation.get["rows"]


def csv_scan(
    spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a header, as strings or with inferred types. Empty fields become null.

    Schema inference takes an extra pass and turns codes such as ``00100`` into numbers, so it is
    meant for exploring unfamiliar files. Disable `multi_line` when no field contains a line break,
    so that large files can be split across tasks. The read fails if headers differ between files.
    """

    def read_csv(**options: str) -> DataFrame:
        reader = spark.read.options(**_CSV_OPTIONS, **options)
        return reader.csv(
            path, inferSchema=infer_types, multiLine=multi_line, enforceSchema=False
        )

    # The parser's line separator auto-detection would also rewrite carriage returns inside fields.
    header = spark.read.text(path, lineSep="\n").first()
    return (
        read_csv() if header and header.value.endswith("\r") else read_csv(lineSep="\n")
    )


def cast_to_schema(
    text_df: DataFrame, schema: StructType, plain_numerals: bool = True
) -> DataFrame:
    """Cast string columns to the types in `schema`. Malformed numbers become null."""
    return text_df.select(
        *(
            parse_as(col(field.name), field.dataType, plain_numerals).alias(field.name)
            for field in schema
        )
    )


def read_raw_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read the 28 raw columns of a landed extract as strings, matching names case-insensitively.

    Columns may appear in any order. Only those dropped during cleaning may be missing.
    """
    text_df = csv_scan(spark, path, multi_line=multi_line)
    columns_by_name = {
        name.lower(): col(name)
        for name in text_df.columns
        if name.lower() in RAW_CLAIMS.names
    }
    if missing := [name for name in CLEAN_NAMES if name not in columns_by_name]:
        raise SchemaMismatchError(f"{path} lacks the columns {', '.join(missing)}")
    null_column = lit(None).cast("string")
    return text_df.select(
        *(
            columns_by_name.get(name, null_column).alias(name)
            for name in RAW_CLAIMS.names
        )
    )


def read_raw_claims(
    spark: SparkSession,
    path: str,
    plain_numerals: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a landed extract with the declared schema, preserving leading zeros in codes.

    By default, every number written by `land_raw_csv` round-trips. `plain_numerals` enforces the
    source's number format, treating values with an exponent or more than 18 digits as malformed.
    """
    return cast_to_schema(
        read_raw_text(spark, path, multi_line), RAW_CLAIMS, plain_numerals
    )
