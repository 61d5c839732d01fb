"""Data profiling for flat tables. Each profile takes one pass and shuffles one row per task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    stddev_samp,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField

from claimforge.session import parallelism, create_small_df

# 2**14 registers give a standard error of 0.8 percent.
CARDINALITY_SKETCH_BITS = 14

_SCHEMA_COLUMNS = (
    "column_name string, ordinal int, data_type string, is_nullable boolean"
)


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _aggregate_per_column(
    df: DataFrame, stats_fn: Callable[[Column, StructField], dict[str, Column]]
) -> DataFrame:
    """Return one row of statistics per column. Each input split is aggregated in its own task."""
    column_stats = {
        field.name: stats_fn(_quoted_column(field.name), field) for field in df.schema
    }
    structs = (
        struct(lit(name), *stats.values()) for name, stats in column_stats.items()
    )
    stats_df = df.agg(array(*structs).alias("columns")).select(inline("columns"))
    return stats_df.toDF("column_name", *column_stats[df.columns[0]])


def _null_stats(values: Column, _: StructField) -> dict[str, Column]:
    return {"null_count": count("*") - count(values)}


def _summary_stats(values: Column, field: StructField) -> dict[str, Column]:
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    base_stats = {
        "value_count": count(values),
        **dict.fromkeys(["mean", "stddev", "min_number", "max_number"], null_double),
        **dict.fromkeys(["min_text", "max_text"], null_string),
    }
    if isinstance(field.dataType, NumericType):
        numeric_values = values.cast("double")
        return base_stats | {
            "mean": avg(numeric_values),
            "stddev": stddev_samp(numeric_values),
            "min_number": F.min(numeric_values),
            "max_number": F.max(numeric_values),
        }
    return base_stats | {
        "min_text": F.min(values).cast("string"),
        "max_text": F.max(values).cast("string"),
    }


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return up to `n` arbitrary rows. This is not a random sample."""
    return df.limit(n)


def profile_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count` and `column_count`."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Return the name, ordinal position, data type and nullability of each column."""
    columns = [
        (field.name, ordinal, field.dataType.simpleString(), field.nullable)
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return create_small_df(df.sparkSession, columns, _SCHEMA_COLUMNS)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the `null_count` of each column, which is zero for an empty table."""
    return _aggregate_per_column(df, _null_stats)


def profile_describe(df: DataFrame) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max as typed values.

    Numeric-looking strings are not cast, since statistics like a mean postal code are meaningless.
    """
    return _aggregate_per_column(df, _summary_stats)


def profile(df: DataFrame) -> DataFrame:
    """Return the schema, shape, null counts and summary statistics, with one row per column."""
    shape = {"row_count": count("*"), "column_count": lit(len(df.columns))}
    stats_df = _aggregate_per_column(
        df,
        lambda values, field: shape
        | _null_stats(values, field)
        | _summary_stats(values, field),
    )
    return profile_schema(df).join(stats_df, "column_name")


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact `value_count` and approximate distinct count of each column.

    HyperLogLog sketches are too large to send from every input split to a single task, so they are
    merged in two stages: first within buckets of splits, then across buckets.
    """

    def build_partial_stats(values: Column) -> Column:
        # Hash the values first: the sketch supports neither doubles nor empty strings.
        hashes = when(values.isNotNull(), xxhash64(values))
        sketch = hll_sketch_agg(hashes, CARDINALITY_SKETCH_BITS)
        return struct(count(values).alias("count"), sketch.alias("sketch"))

    def merge_partial_stats(partials: Column, _: StructField) -> dict[str, Column]:
        return {
            "value_count": zeroifnull(F.sum(partials["count"])),
            "approx_distinct": hll_sketch_estimate(hll_union_agg(partials["sketch"])),
        }

    bucket_count = parallelism(df.sparkSession)
    partials = struct(
        *(build_partial_stats(_quoted_column(name)).alias(name) for name in df.columns)
    )
    partials_df = df.groupBy(spark_partition_id() % bucket_count).agg(
        partials.alias("summaries")
    )
    return _aggregate_per_column(partials_df.select("summaries.*"), merge_partial_stats)
