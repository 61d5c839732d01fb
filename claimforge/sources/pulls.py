"""Ingest the paged source into a request log, so that a long pull can be repaired or resumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from claimforge.schema import INPUT_TABLES
from claimforge.sources.page_log import (
    get_latest_pages,
    request_outcomes,
    filter_valid_pages,
)
from claimforge.sources.paged import (
    PagedSource,
    page_offsets,
    request_pages,
    iter_offset_batches,
)
from claimforge.sources.parquet import read_parquet_or_empty
from claimforge.storage import materialize

# Limit the row group size, since readers may hold a whole row group of response bodies in memory.
RECORDS_PER_ROW_GROUP = 50_000

_REQUEST_LOG_SCHEMA = INPUT_TABLES["api_pages"]


def pull(
    spark: SparkSession, source: PagedSource, log_path: str, pull_id: int
) -> DataFrame:
    """Request a pull's missing pages, log the responses, and return the pull's log.

    A failed request is logged instead of failing the job. The next call retries it, along with any
    empty page that precedes a non-empty one. Valid pages and pages past a known end are not
    refetched. Without a row limit, request batches continue until one reaches the end, or until an
    entire batch past the last valid page fails. Supports only one writer at a time.
    """

    def read_pull_log() -> DataFrame:
        return read_parquet_or_empty(spark, log_path, _REQUEST_LOG_SCHEMA).where(
            col("pull_id") == pull_id
        )

    def get_progress(pages: DataFrame) -> tuple[int | None, int]:
        """Return the end offset, if known, and the offset of the last valid page."""
        offset = col("page_offset")
        end = F.min(when(col("record_count") == 0, offset))
        return pages.agg(end, coalesce(F.max(offset), lit(-1))).first()

    last_id = (
        read_parquet_or_empty(spark, log_path, _REQUEST_LOG_SCHEMA)
        .agg(F.max("request_id"))
        .first()[0]
        or 0
    )
    pages = materialize(
        filter_valid_pages(get_latest_pages(request_outcomes(read_pull_log())))
    )
    end, _ = get_progress(pages)
    for batch in iter_offset_batches(spark, source):
        offset_range = (
            batch
            if end is None
            else range(batch.start, min(batch.stop, end), batch.step)
        )
        missing_offsets = page_offsets(spark, source, offset_range).join(
            pages, "page_offset", "left_anti"
        )
        if not missing_offsets.isEmpty():
            _log_requests(missing_offsets, source, log_path, pull_id, last_id + 1)
            new_responses = read_pull_log().where(
                col("request_id") > last_id + batch.start // batch.step
            )
            outcomes = pages.unionByName(
                request_outcomes(new_responses).drop("page_size")
            )
            pages = materialize(filter_valid_pages(get_latest_pages(outcomes)))
        end, last_valid_offset = get_progress(pages)
        if last_valid_offset < batch.start or (end is not None and end <= batch.stop):
            break
    return read_pull_log()


def _log_requests(
    offsets: DataFrame, source: PagedSource, log_path: str, pull_id: int, first_id: int
) -> None:
    # Request ids derive from page numbers, so they have gaps but are stable across task retries.
    page_number = call_function("div", col("page_offset"), lit(source.page_size))
    request_metadata = {
        "request_id": first_id + page_number,
        "pull_id": lit(pull_id),
        "page_size": lit(source.page_size),
    }
    responses = (
        request_pages(offsets, source)
        .withColumns(request_metadata)
        .to(_REQUEST_LOG_SCHEMA)
    )
    pages_per_row_group = max(1, RECORDS_PER_ROW_GROUP // source.page_size)
    writer = responses.write.option(
        "parquet.block.row.count.limit", pages_per_row_group
    )
    writer.parquet(log_path, mode="append")
