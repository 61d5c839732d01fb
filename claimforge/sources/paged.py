"""Read a source with offset-based pagination, fetching pages in parallel."""

import logging
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException

import pyarrow as pa
import pyarrow.json as arrow_json
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    format_string,
    raise_error,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from claimforge.schema import INPUT_TABLES, SOURCE_FIELDS, project_schema
from claimforge.session import parallelism
from claimforge.sources.page_log import CLAIM_RECORD_SCHEMA, with_records
from claimforge.storage import materialize, create_scratch_dir

log = logging.getLogger(__name__)

# Batches double in size up to this many pages per task, which caps what a failed task refetches.
MAX_PAGES_PER_TASK = 64

_EMPTY_ARRAY = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*")
_RESPONSE_SCHEMA = project_schema(
    INPUT_TABLES["api_pages"],
    ["page_offset", "fetched_at", "http_status", "response_body"],
)
_CONFORMING_RECORDS_FIELD = StructField("plain_records", ArrayType(CLAIM_RECORD_SCHEMA))
_PAGE_ARROW_SCHEMA = to_arrow_schema(StructType([_CONFORMING_RECORDS_FIELD]))

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class IncompleteSourceError(RuntimeError):
    """Raised when the source does not return all of its records."""


@dataclass(frozen=True)
class PagedSource:
    """The location and request settings of a paged source.

    `address` may contain ``{size}`` and ``{offset}``; otherwise both are added as query parameters.
    A non-HTTP address is treated as a file URI, such as a mirror of the source in an object store.
    Without `row_limit`, the source is read up to its first empty page. Without `requests_at_once`,
    request concurrency defaults to the session's parallelism.
    """

    address: str
    page_size: int = 5_000
    row_limit: int | None = None
    requests_at_once: int | None = None
    timeout_seconds: float = 60.0
    attempts: int = 3
    backoff_seconds: float = 1.0

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.attempts < 1:
            raise ValueError("page_size and attempts must be positive")

    def page_address(self, offset: int) -> str:
        """Return the URI of the page that starts at `offset`."""
        if "{offset}" in self.address:
            template = self.address.replace("{size}", str(self.page_size))
            return template.replace("{offset}", str(offset))
        query = urllib.parse.urlencode({"size": self.page_size, "offset": offset})
        return f"{self.address}{'&' if '?' in self.address else '?'}{query}"

    def fetch(self, offset: int) -> tuple[int, str]:
        """Fetch a page's status and body, retrying transient HTTP failures with backoff."""
        address = self.page_address(offset)
        if urllib.parse.urlsplit(address).scheme not in ("http", "https"):
            file_system, path = FileSystem.from_uri(address)
            with file_system.open_input_stream(path) as stream:
                return 200, stream.readall().decode("utf-8-sig")
        for attempt in range(self.attempts - 1):
            try:
                return self._request(address)
            except (OSError, HTTPException) as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.backoff_seconds * 2**attempt)
        return self._request(address)

    def _request(self, address: str) -> tuple[int, str]:
        with urllib.request.urlopen(address, timeout=self.timeout_seconds) as response:
            return response.status, response.read().decode("utf-8-sig")

    def try_fetch(self, offset: int) -> tuple[int | None, str | None]:
        """Like `fetch`, but on failure return the HTTP error status, if any, and no body."""
        try:
            return self.fetch(offset)
        except (OSError, HTTPException, UnicodeDecodeError) as error:
            log.warning("the request for offset %d failed: %s", offset, error)
            return (
                error.code if isinstance(error, urllib.error.HTTPError) else None
            ), None


def _is_retryable(error: Exception) -> bool:
    """Return whether the error is transient: a network failure, throttling or a server error."""
    if isinstance(error, urllib.error.HTTPError):
        return error.code in (408, 429) or error.code >= 500
    return True


def iter_offset_batches(spark: SparkSession, source: PagedSource) -> Iterator[range]:
    """Yield one batch of all offsets below the row limit, or else growing batches indefinitely."""
    if source.row_limit is not None:
        yield range(0, source.row_limit, source.page_size)
        return
    start, pages_per_task = 0, 1
    while True:
        stop = (
            start + _num_fetch_tasks(spark, source) * pages_per_task * source.page_size
        )
        yield range(start, stop, source.page_size)
        start = stop
        pages_per_task = min(2 * pages_per_task, MAX_PAGES_PER_TASK)


def page_offsets(spark: SparkSession, source: PagedSource, wave: range) -> DataFrame:
    """Return a batch's `page_offset` values, partitioned into an ascending range per fetch task."""
    num_tasks = max(1, min(len(wave), _num_fetch_tasks(spark, source)))
    return spark.range(wave.start, wave.stop, wave.step, num_tasks).toDF("page_offset")


def _num_fetch_tasks(spark: SparkSession, source: PagedSource) -> int:
    return source.requests_at_once or parallelism(spark)


def _parse_conforming_records(body: str | None) -> pa.ListArray | None:
    """Parse a body into one record list if all fields are declared and hold strings or nulls."""
    # Arrow treats a NUL character as the end of the input.
    if body is None or "\0" in body:
        return None
    parse_options = arrow_json.ParseOptions(
        _PAGE_ARROW_SCHEMA, unexpected_field_behavior="error"
    )
    try:
        envelope = b'{"plain_records":%b}' % body.encode()
        read_options = arrow_json.ReadOptions(
            use_threads=False, block_size=len(envelope) + 1
        )
        page = arrow_json.read_json(
            pa.BufferReader(envelope), read_options, parse_options
        )
        page.validate(full=True)
    except (ValueError, pa.ArrowException):
        return None
    records = page.column(0).chunk(0)
    is_conforming = (
        page.num_rows == 1 and not records.null_count and not records.values.null_count
    )
    return records if is_conforming else None


def _fetch_responses(
    offsets: DataFrame,
    fetch: Callable[[int], tuple],
    stop_early: bool = False,
    parse: bool = False,
) -> DataFrame:
    """Fetch each offset on the executors, holding one page per task in memory at a time.

    With `stop_early`, a task stops after an empty page or a failed request. With `parse`, a page
    that conforms to the schema is returned as `plain_records` instead of its raw body.
    """
    schema = StructType([*_RESPONSE_SCHEMA, _CONFORMING_RECORDS_FIELD])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offset in [
            offset for batch in batches for offset in batch["page_offset"].to_pylist()
        ]:
            fetched_at, (status, body) = datetime.now(UTC), fetch(offset)
            records = (
                _parse_conforming_records(body) if parse and status == 200 else None
            )
            payload = ([body], [None]) if records is None else ([None], records)
            yield pa.record_batch(
                [[offset], [fetched_at], [status], *payload], schema=arrow_schema
            )
            if stop_early and (body is None or _EMPTY_ARRAY.fullmatch(body)):
                return

    return offsets.mapInArrow(fetch_partition, schema)


def _fetch_parsed_responses(
    offsets: DataFrame, fetch: Callable[[int], tuple], stop_early: bool = False
) -> DataFrame:
    """Fetch each offset and parse its response into `records`, which is null if it is invalid.

    Field names make up most of a body's size, so conforming pages are parsed in the Python worker
    and only their values reach the JVM. Other bodies fall back to `with_records`.
    """
    pages = with_records(_fetch_responses(offsets, fetch, stop_early, parse=True))
    return pages.withColumn("records", coalesce("plain_records", "records")).drop(
        "plain_records"
    )


def request_pages(offsets: DataFrame, source: PagedSource) -> DataFrame:
    """Request each `page_offset` and return its timestamp, status and body, including failures."""
    repartitioned = offsets.repartition(
        _num_fetch_tasks(offsets.sparkSession, source), "page_offset"
    )
    return _fetch_responses(repartitioned, source.try_fetch).select(
        *_RESPONSE_SCHEMA.names
    )


def fetch_pages(spark: SparkSession, source: PagedSource, folder: str) -> DataFrame:
    """Fetch the source's pages into a new directory and return their `page_offset` and `records`.

    With a row limit, all pages below it are fetched. Without one, batches of pages are fetched in
    parallel up to the first empty page, and each task wastes at most one request on an empty page.
    A partial page does not end pagination.
    """
    if source.row_limit is not None:
        return materialize(
            _fetch_pages_below_limit(spark, source), folder, compression="zstd"
        )
    for batch_id, batch in enumerate(iter_offset_batches(spark, source)):
        offsets = page_offsets(spark, source, batch)
        responses = _fetch_parsed_responses(offsets, source.try_fetch, stop_early=True)
        with_counts = responses.withColumn("record_count", array_size("records"))
        pages = materialize(
            with_counts, f"{folder}/wave={batch_id}", compression="zstd"
        )
        first_outcome = F.min(struct("page_offset", "http_status", "record_count"))
        end_page = (
            pages.where(zeroifnull("record_count") == 0).agg(first_outcome).first()[0]
        )
        if end_page is not None:
            break
    if end_page.record_count is None:
        address = source.page_address(end_page.page_offset)
        raise IncompleteSourceError(
            f"{address} (status {end_page.http_status}) gave no array of objects"
        )
    fetched_pages = spark.read.schema(pages.schema).parquet(folder)
    return fetched_pages.where(col("page_offset") <= end_page.page_offset).select(
        "page_offset", "records"
    )


def _fetch_pages_below_limit(spark: SparkSession, source: PagedSource) -> DataFrame:
    (batch,) = iter_offset_batches(spark, source)
    responses = _fetch_parsed_responses(
        page_offsets(spark, source, batch), source.fetch
    )
    invalid_page_error = raise_error(
        format_string(
            "the page at offset %d (status %d) is no JSON array of objects",
            "page_offset",
            "http_status",
        )
    )
    records = coalesce(col("records"), invalid_page_error).alias("records")
    return responses.select("page_offset", records)


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Explode fetched pages into records, with the 28 raw columns as unmodified strings."""
    records = pages.select(explode("records").alias("record"))
    return records.select(
        *(col("record")[field.spelling].alias(field.name) for field in SOURCE_FIELDS)
    )


def paged_json_source(spark: SparkSession, source: PagedSource) -> DataFrame:
    """Read all records from the source, or only the pages below its row limit if one is set.

    Executors fetch and parse the pages. The last page is not truncated to the limit. A failed
    request, or a body that is not an array of objects, fails the job to prevent silent data loss.
    Without a limit, pages are fetched eagerly because the page count is unknown.
    """
    if source.row_limit is None:
        return extract_page_records(
            fetch_pages(spark, source, create_scratch_dir(spark, "pages"))
        )
    return extract_page_records(_fetch_pages_below_limit(spark, source))
