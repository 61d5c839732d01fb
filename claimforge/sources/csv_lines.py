"""Parse and validate multiple CSV files, each with its own header.

The input has one row per CSV record: `file_id`, `line_no` (0 for the header) and `line_text`.
Files without a header are skipped. A file's lines are never collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    every,
    get,
    lit,
    posexplode,
    size,
    some,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from claimforge.functions.text import (
    empty_to_null,
    is_numeral,
    parse_as,
    prevent_inlining,
    split_csv_record,
    unquote,
)
from claimforge.operators.skew import skew_aware_join, materialize_for_size_stats
from claimforge.schema import (
    BIGINT,
    DOUBLE,
    RAW_CLAIMS,
    SOURCE_FIELDS,
    SOURCE_FIELD_NAMES,
    STRING,
)


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = transform(split_csv_record(col("line_text")), unquote)
    return lines.where(col("line_no") == 0).select(
        "file_id", prevent_inlining(names).alias("names")
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(col("line_no") != 0)


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add each line's `fields`, still quoted, and their `field_count`."""
    fields = prevent_inlining(split_csv_record(col("line_text")))
    return lines.withColumn("fields", fields).withColumn("field_count", size("fields"))


def _align_to_header(lines: DataFrame) -> DataFrame:
    """Return data lines with their header's `column_count` and the 28 raw columns as strings."""
    positions = transform(
        lit(SOURCE_FIELD_NAMES),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    layouts = _parse_headers(lines).select(
        "file_id", size("names").alias("column_count"), positions.alias("places")
    )
    with_layout = _with_fields(
        skew_aware_join(
            _data_lines(lines), materialize_for_size_stats(layouts), ["file_id"]
        )
    )
    quoted_records = with_layout.withColumns(
        {
            name: get("fields", col("places")[i])
            for i, name in enumerate(RAW_CLAIMS.names)
        }
    )
    return quoted_records.withColumns(
        {name: empty_to_null(unquote(col(name))) for name in RAW_CLAIMS.names}
    )


def typed_records(lines: DataFrame) -> DataFrame:
    """Parse the lines whose field count matches their header into typed raw claims.

    Unknown columns are ignored. Missing columns, empty fields and malformed numbers become null.
    """
    typed_columns = (
        parse_as(col(f.name), f.data_type).alias(f.name) for f in SOURCE_FIELDS
    )
    well_formed = _align_to_header(lines).where(
        col("field_count") == col("column_count")
    )
    return well_formed.select("file_id", "line_no", *typed_columns)


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a wrong field count or a malformed number, with the failure reason."""
    numeric_types = {
        field.name: field.data_type
        for field in SOURCE_FIELDS
        if field.data_type != STRING
    }
    malformed_fields = concat_ws(
        ",",
        *(
            when(~is_numeral(col(name), numeric_types[name]), name)
            for name in sorted(numeric_types)
        )
    )
    field_count_diff = col("field_count") - col("column_count")
    reason = (
        when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(col("bad_fields") != "", "bad_number")
    )
    return (
        _align_to_header(lines)
        .withColumn(
            "bad_fields",
            prevent_inlining(when(field_count_diff == 0, malformed_fields)),
        )
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .select(
            "file_id", "line_no", "reason", "field_count", "bad_fields", "line_text"
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and flag casts that drop leading zeros."""
    values = (
        _with_fields(_data_lines(lines))
        .select("file_id", "field_count", posexplode("fields").alias("place", "field"))
        .withColumn("value", unquote(col("field")))
        .where(~col("field").isin("", '""'))
    )
    value = col("value")
    # Group by field count too, so lines that don't match the header are dropped after aggregation.
    group_keys = ["file_id", "field_count", "place"]
    column_stats = values.groupBy(*group_keys).agg(
        count("*").alias("value_count"),
        every(is_numeral(value, BIGINT)).alias("all_whole"),
        every(is_numeral(value, DOUBLE)).alias("all_numbers"),
        some(value.rlike(r"\A0[0-9]")).alias("has_leading_zero"),
    )
    header_columns = _parse_headers(lines).select(
        "file_id",
        size("names").alias("field_count"),
        posexplode("names").alias("place", "column_name"),
    )
    inferred_type = when(col("all_whole"), "bigint").when(col("all_numbers"), "double")
    loses_leading_zeros = col("all_numbers") & col("has_leading_zero")
    return header_columns.join(column_stats, group_keys, "left").select(
        "file_id",
        (col("place") + 1).alias("ordinal"),
        "column_name",
        inferred_type.otherwise("string").alias("inferred_type"),
        zeroifnull("value_count").alias("value_count"),
        coalesce(loses_leading_zeros, lit(False)).alias("loses_zeros"),
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Report schema drift per file: missing, extra and reordered header columns."""
    actual = col("names")
    expected = lit(SOURCE_FIELD_NAMES)
    missing = array_except(expected, actual)

    def format_names(columns: Column) -> Column:
        return array_join(sort_array(columns), ",")

    is_reordered = array_intersect(actual, expected) != array_intersect(
        expected, actual
    )
    line_counts = _data_lines(lines).groupBy("file_id").count()
    return (
        _parse_headers(lines)
        .join(line_counts, "file_id", "left")
        .select(
            "file_id",
            size(actual).alias("column_count"),
            zeroifnull("count").alias("data_lines"),
            format_names(missing).alias("missing_columns"),
            format_names(array_except(actual, expected)).alias("extra_columns"),
            is_reordered.alias("is_reordered"),
            (size(missing) == 0).alias("is_complete"),
        )
    )
