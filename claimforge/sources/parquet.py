"""Write Parquet datasets and read them against a declared schema."""

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from claimforge import storage
from claimforge.schema import STRING, ZONE_PARTITION_COLUMNS, build_schema
from claimforge.session import create_small_df

# Maps each declared type to the stored types that can be upcast to it without loss.
SAFE_UPCAST_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaMismatchError(ValueError):
    """Raised when a dataset is missing a declared column or would require a lossy cast."""


def parquet_sink(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a dataset and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def parquet_partitioned_sink(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str] = ZONE_PARTITION_COLUMNS,
    keep_other_folders: bool = False,
    rebalance: bool = True,
) -> None:
    """Overwrite a partitioned dataset, or only the partitions present in `rows`.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Disable it
    for rows that are already clustered by partition.
    """
    overwrite_mode = "dynamic" if keep_other_folders else "static"
    clustered = rows.hint("rebalance", *partition_cols) if rebalance else rows
    writer = clustered.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols))


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a dataset with the given schema, or return an empty DataFrame if it does not exist."""
    if not storage.exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def parquet_typed_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset's declared columns in schema order, rejecting lossy casts.

    Every file is validated, as Spark inspects only one and reads columns missing elsewhere as null.
    """
    df = spark.read.parquet(path)
    for file, columns in _find_distinct_file_schemas(spark, df.inputFiles()):
        # Spark trusts its own footer metadata, even if another writer has since dropped columns.
        spark_dtypes = spark.read.parquet(file).dtypes
        file_types = {
            name: dtype
            for name, dtype in spark_dtypes
            if columns is None or name in columns
        }
        partition_types = {
            name: dtype for name, dtype in df.dtypes if f"/{name}=" in file
        }
        _check_types(file, file_types | partition_types, schema)
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def _find_distinct_file_schemas(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[str, list[str] | None]]:
    """Read all footers on the executors and return one file and its columns per distinct schema.

    Each file that cannot be opened is returned separately, with None for its columns.
    """

    def read_footer(file: str) -> dict:
        try:
            file_system, path = FileSystem.from_uri(file)
            file_schema = pq.read_schema(path, filesystem=file_system)
        except (OSError, pa.ArrowException):
            return {"file": file, "columns": None, "types": file}
        return {
            "file": file,
            "columns": file_schema.names,
            "types": str(file_schema.types),
        }

    output_schema = build_schema(file=STRING, columns=ArrayType(STRING), types=STRING)
    arrow_schema = to_arrow_schema(output_schema)

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(map(read_footer, batch["file"].to_pylist()))
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    file_schemas = create_small_df(spark, zip(files), "file string").mapInArrow(
        read_footers, output_schema
    )
    distinct_schemas = file_schemas.groupBy("columns", "types").agg(
        F.min("file").alias("file")
    )
    return [(unquote(row.file), row.columns) for row in distinct_schemas.collect()]


def _check_types(file: str, stored_types: dict[str, str], schema: StructType) -> None:
    errors = []
    for field in schema:
        expected = field.dataType.simpleString()
        actual = stored_types.get(field.name)
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and actual not in SAFE_UPCAST_SOURCE_TYPES.get(
            expected, ()
        ):
            errors.append(f"{field.name} is {actual}, which does not fit {expected}")
    if errors:
        raise SchemaMismatchError(f"{file}: {'; '.join(errors)}")
