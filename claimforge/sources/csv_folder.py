"""Read a directory of CSV files with arbitrary headers as numbered records.

Spark's CSV reader processes each multiline file in a single task. This reader splits files of any
size at line boundaries instead. A line continues the previous record if the running count of
preceding quotes in its file is odd. This requires well-formed quoting, with inner quotes doubled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    xxhash64,
)

from claimforge.functions.text import split_csv_record
from claimforge.operators.ordered import OrderedGroups, preceding_sum
from claimforge.storage import materialize

_FILE_COLUMNS = ["file_id", "file_path"]
_POSITION_COLUMNS = ["split_start", "row_id"]


def read_csv_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per CSV record, including headers, in the schema that `csv_lines` expects.

    `file_id` is the numeric file name, as in ``17.csv``, or otherwise a hash of `file_path`.
    `line_no` is the zero-based record index. `line_text` is the record without its trailing LF or
    CRLF, and `field_count` is its number of fields. A file's byte order mark (BOM) is stripped.
    """
    text = col("value")
    path = col("_metadata.file_path")
    file_number = regexp_extract("_metadata.file_name", r"^(0|-?[1-9][0-9]*)\.csv$", 1)
    # Materialize so that the generated IDs are stable across later stages and retries.
    lines = materialize(
        spark.read.text(input_dir, lineSep="\n").select(
            coalesce(file_number.try_cast("long"), xxhash64(path)).alias("file_id"),
            path.alias("file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row_id"),
            (octet_length(text) - octet_length(replace(text, lit('"')))).alias(
                "quotes"
            ),
            text,
        )
    )
    is_record_end = (col("quotes_before") + col("quotes")) % 2 == 0
    numbered_lines = (
        OrderedGroups.of(lines, _FILE_COLUMNS, _POSITION_COLUMNS)
        .scan(quotes_before=preceding_sum(col("quotes")))
        .scan(line_no=preceding_sum(is_record_end.cast("long")))
        .result()
    )
    record_text = array_join(
        sort_array(collect_list(struct(*_POSITION_COLUMNS, text)))["value"], "\n"
    )
    records = numbered_lines.groupBy(*_FILE_COLUMNS, "line_no").agg(
        regexp_replace(record_text, r"\r\z", "").alias("line_text")
    )
    field_count = size(split_csv_record(col("line_text"))).alias("field_count")
    return records.select("file_id", "line_no", field_count, "line_text", "file_path")
