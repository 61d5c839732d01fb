"""Extract claim records from the paged source's request log.

A response is valid if its status is 200 and its entire body is a JSON array of objects. Bodies are
parsed in the task that reads them; responses are deduplicated using only their ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    isnull,
    lit,
    max_by,
    size,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from claimforge.functions.text import empty_to_null, prevent_inlining
from claimforge.operators.skew import skew_aware_join, materialize_for_size_stats
from claimforge.schema import SOURCE_FIELDS, SOURCE_FIELD_NAMES, STRING, build_schema
from claimforge.storage import materialize

PAGE_KEY = ["pull_id", "page_offset"]

_END_SENTINEL = "end_of_response_body"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged_text",
}

# Schemas for parsing a record's declared fields, all its keys, or only its presence.
CLAIM_RECORD_SCHEMA = build_schema(
    **dict.fromkeys([*SOURCE_FIELD_NAMES, _END_SENTINEL], STRING)
)
MAP_RECORD_SCHEMA = MapType(STRING, STRING)
MINIMAL_RECORD_SCHEMA = build_schema(**{_END_SENTINEL: STRING})


def with_records(
    responses: DataFrame, record_type: StructType | MapType = CLAIM_RECORD_SCHEMA
) -> DataFrame:
    """Replace `response_body` with a parsed `records` array, which is null for invalid responses.

    By itself, `from_json` accepts a single object as an array and ignores trailing text. To reject
    both, the body is parsed inside an envelope in which a sentinel must immediately follow it.
    """
    envelope = concat(
        lit('{"body_and_end":['),
        col("response_body"),
        lit(f',[{{"{_END_SENTINEL}":""}}]]}}'),
    )
    envelope_schema = build_schema(
        body_and_end=ArrayType(ArrayType(record_type)), damaged_text=STRING
    )
    parsed = from_json(
        when(col("http_status") == 200, envelope), envelope_schema, _STRICT_JSON_OPTIONS
    )

    parts = col("parsed.body_and_end")
    records = get(parts, 0)
    is_valid = (
        col("parsed.damaged_text").isNull()
        & (size(parts) == 2)
        & get(get(parts, 1), 0)[_END_SENTINEL].isNotNull()
        & forall(records, lambda record: record.isNotNull())
    )
    return (
        responses.withColumn("parsed", prevent_inlining(parsed))
        .withColumn("records", when(is_valid, records))
        .drop("parsed", "response_body")
    )


def claim_fields(record: Column) -> list[Column]:
    """Return a parsed record's 28 raw columns as strings. Missing and empty values become null."""
    return [
        empty_to_null(record[field.spelling]).alias(field.name)
        for field in SOURCE_FIELDS
    ]


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Return each request's metadata and `record_count`, which is null for invalid responses."""
    parsed = with_records(responses, MINIMAL_RECORD_SCHEMA)
    record_count = array_size("records").alias("record_count")
    return materialize(
        parsed.select("request_id", *PAGE_KEY, "page_size", record_count)
    )


def get_latest_pages(outcomes: DataFrame) -> DataFrame:
    """Return the latest valid response for each pull and offset."""
    return (
        outcomes.where(col("record_count").isNotNull())
        .groupBy(*PAGE_KEY)
        .agg(
            F.max("request_id").alias("request_id"),
            max_by("record_count", "request_id").alias("record_count"),
        )
    )


def filter_valid_pages(pages: DataFrame) -> DataFrame:
    """Drop empty pages that precede a non-empty page in their pull, as they must be refetched."""
    offset = col("page_offset")
    has_records = col("record_count") > 0
    last_nonempty = (
        pages.where(has_records)
        .groupBy("pull_id")
        .agg(F.max(offset).alias("last_filled"))
    )
    is_valid = has_records | isnull("last_filled") | (offset > col("last_filled"))
    return (
        skew_aware_join(pages, last_nonempty, ["pull_id"], "left")
        .where(is_valid)
        .drop("last_filled")
    )


def get_pull_end_offsets(pages: DataFrame) -> DataFrame:
    """Return the offset of the first empty page for each pull that has one."""
    empty_pages = pages.where(col("record_count") == 0)
    return empty_pages.groupBy("pull_id").agg(F.min("page_offset").alias("end_offset"))


def extract_pull_records(responses: DataFrame) -> DataFrame:
    """Extract records as strings from each pull's latest valid pages, up to its first empty page.

    Partial, failed and missing pages do not end a pull. Records are not deduplicated.
    """
    outcomes = request_outcomes(responses)
    pages = get_latest_pages(outcomes)
    end = col("end_offset")
    selected_pages = skew_aware_join(
        pages, get_pull_end_offsets(pages), ["pull_id"], "left"
    ).where(end.isNull() | (col("page_offset") < end))
    # Far fewer responses are excluded than selected, so their ids are more likely to be broadcast.
    excluded = outcomes.where(col("record_count") > 0).join(
        selected_pages, "request_id", "left_anti"
    )
    included = responses.join(
        materialize_for_size_stats(excluded.select("request_id")),
        "request_id",
        "left_anti",
    )
    records = with_records(included).select(explode("records").alias("record"))
    return records.select(*claim_fields(col("record")))
