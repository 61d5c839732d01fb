"""Tests for paginated fetching. URLs and malformed bodies are synthetic; no network is used."""

import io
import json
import urllib.error
import urllib.request
from dataclasses import dataclass
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from claimforge.plans import steps
from claimforge.sources import paged
from claimforge.sources.csv_files import read_raw_text
from claimforge.sources.page_checks import all_pulls_complete, refetch_plan
from claimforge.sources.page_log import with_records
from claimforge.sources.paged import (
    IncompleteSourceError,
    PagedSource,
    paged_json_source,
)
from claimforge.sources.pulls import RECORDS_PER_ROW_GROUP, pull
from tests.datasets import (
    EDGE_CASE_TEXTS,
    make_claim,
    frame,
    write_page_files,
    record,
    make_response,
)
from tests.support import assert_same_rows, list_data_files, collect_tuples
from tests.test_page_log import mutations


def claims(count: int) -> list[dict]:
    return [make_claim(provider_id=i) for i in range(count)]


@pytest.mark.parametrize(
    ("published", "row_limit", "fetched"),
    [(12, 20, 12), (12, 7, 10), (0, 20, 0), (12, 0, 0)],
)
def test_pages_starting_below_row_limit_are_read_in_full(
    spark, tmp_path, published, row_limit, fetched
):
    source = PagedSource(
        write_page_files(tmp_path, claims(published), 5, 20), 5, row_limit
    )
    records = paged_json_source(spark, source).collect()
    assert sorted(int(row.rndrng_npi) for row in records) == list(range(fetched))


@pytest.mark.parametrize(("row_limit", "warns"), [(10, True), (15, True), (20, False)])
def test_ingest_warns_when_row_limit_may_truncate_source(
    spark, tmp_path, caplog, row_limit, warns
):
    source = PagedSource(write_page_files(tmp_path, claims(12), 5, 20), 5, row_limit)
    steps.ingest(spark, source, str(tmp_path / "raw"))
    assert ("may hold more" in caplog.text) == warns


def drop_leading_records(page_path, count: int = 1) -> None:
    page_path.write_text(json.dumps(json.loads(page_path.read_text())[count:]))


def test_short_page_does_not_mask_row_limit_truncation(spark, tmp_path, caplog):
    source = PagedSource(write_page_files(tmp_path, claims(12), 5, 15), 5, row_limit=10)
    drop_leading_records(tmp_path / "5-0.json")
    assert steps.ingest(spark, source, str(tmp_path / "raw")) == 9
    assert "may hold more" in caplog.text
    with pytest.raises(IncompleteSourceError):
        steps.ingest(spark, source, str(tmp_path / "raw"), require_complete=True)


def test_large_source_with_short_page_is_fully_ingested_without_row_limit(
    spark, tmp_path
):
    source = PagedSource(
        write_page_files(tmp_path, [make_claim()] * 60_001, 5_000, 70_000)
    )
    drop_leading_records(tmp_path / "5000-5000.json")
    assert (
        steps.ingest(spark, source, str(tmp_path / "raw"), require_complete=True)
        == 60_000
    )
    log_df = pull(spark, source, str(tmp_path / "log"), pull_id=1)
    assert (
        steps.ingest(spark, log_df, str(tmp_path / "raw"), require_complete=True)
        == 60_000
    )


def test_pagination_stops_soon_after_end_of_data_and_ignores_later_pages(
    spark, tmp_path
):
    requests_dir = tmp_path / "asked"
    requests_dir.mkdir()

    @dataclass(frozen=True)
    class RecordingSource(PagedSource):
        def fetch(self, offset):
            (requests_dir / str(offset)).touch()
            return PagedSource.fetch(self, offset)

    source = RecordingSource(
        write_page_files(tmp_path, claims(80), 5, 500), 5, requests_at_once=2
    )
    (tmp_path / "5-110.json").write_text(
        json.dumps([record(make_claim(provider_id=999))])
    )
    assert sorted(
        int(row[0]) for row in paged_json_source(spark, source).collect()
    ) == [*range(80)]
    assert sorted(int(file.name) for file in requests_dir.iterdir()) == [
        *range(0, 85, 5),
        110,
        115,
    ]


@pytest.mark.parametrize("body", ['{"error": "busy"}', None])
def test_invalid_page_before_end_of_data_fails_ingest_without_row_limit(
    spark, tmp_path, body
):
    source = PagedSource(write_page_files(tmp_path, claims(12), 5, 20), 5)
    raw_path = str(tmp_path / "raw")
    steps.ingest(spark, source, raw_path)
    if body is None:
        (tmp_path / "5-5.json").unlink()
    else:
        (tmp_path / "5-5.json").write_text(body)
    with pytest.raises(IncompleteSourceError, match="5-5.json"):
        steps.ingest(spark, source, raw_path)
    assert read_raw_text(spark, raw_path).count() == 12


@pytest.mark.parametrize("row_limit", [None, 20])
def test_premature_empty_page_is_refetched(spark, tmp_path, row_limit):
    source = PagedSource(write_page_files(tmp_path, claims(15), 5, 20), 5, row_limit)
    (tmp_path / "5-5.json").write_text("[]")
    initial_df = pull(spark, source, str(tmp_path / "log"), pull_id=7)
    assert not all_pulls_complete(initial_df)
    assert collect_tuples(refetch_plan(initial_df)) == [(7, 5, 5, 5, 1)]

    write_page_files(tmp_path, claims(15), 5, 20)
    retried_df = pull(spark, source, str(tmp_path / "log"), pull_id=7)
    assert (
        retried_df.count() == initial_df.count() + 1
        and collect_tuples(refetch_plan(retried_df)) == []
    )
    assert (
        steps.ingest(spark, retried_df, str(tmp_path / "raw"), require_complete=True)
        == 15
    )


def test_pull_from_unavailable_source_stops_after_one_batch(spark, tmp_path):
    source = PagedSource(write_page_files(tmp_path, [], 5, 0), 5, requests_at_once=3)
    assert pull(spark, source, str(tmp_path / "log"), pull_id=1).count() == 3


@pytest.mark.parametrize(("requests_at_once", "tasks"), [(None, 4), (2, 2)])
def test_pages_are_fetched_by_multiple_tasks(spark, requests_at_once, tasks):
    source = PagedSource("https://source.invalid/claims", 5, 20, requests_at_once)
    assert paged_json_source(spark, source).rdd.getNumPartitions() == tasks


@pytest.mark.parametrize(
    "body", ['{"error": "busy"}', '[{"HCPCS_Cd": "1"}', "[1]", None]
)
def test_invalid_page_fails_ingest_and_preserves_previous_output(spark, tmp_path, body):
    source = PagedSource(write_page_files(tmp_path, claims(7), 5, 10), 5, 10)
    raw_path = tmp_path / "raw"
    steps.ingest(spark, source, str(raw_path))
    if body is None:
        source = PagedSource(source.address, 5, 15)
    else:
        (tmp_path / "5-5.json").write_text(body)
    with pytest.raises(Exception, match="5-10.json" if body is None else "offset 5"):
        steps.ingest(spark, source, str(raw_path))
    assert read_raw_text(spark, str(raw_path)).count() == 7


def test_standard_pages_send_only_parsed_values_to_jvm(spark, tmp_path):
    rows = [make_claim(hcpcs_desc=text) for text in EDGE_CASE_TEXTS]
    source = PagedSource(write_page_files(tmp_path, rows, 5, len(rows)), 5, len(rows))
    with patch.object(paged, "with_records", wraps=with_records) as parser_spy:
        records_df = paged_json_source(spark, source)
    assert_same_rows(records_df, [record(row).values() for row in rows])
    assert parser_spy.call_args.args[0].where("response_body IS NOT NULL").isEmpty()


def test_fetched_and_logged_pages_parse_to_same_records(spark):
    page = ' [{"HCPCS_Cd": "a\\"\\u00e9\\n", "HCPCS_Desc": "\\\\x"},\n {}, {"Tot_Benes": null}]\n'
    values = [
        "1.10",
        "true",
        "NaN",
        "[1]",
        '{"a": 1}',
        '"\\udc00"',
        '"\\ud800"',
        '"\\u0000"',
    ]
    fields = [*values, '"a", "HCPCS_Cd": "b"', '"a", "Note": "b"', '"a", "Note": NaN']
    bodies = [
        *mutations(page),
        *(f'[{{"HCPCS_Cd": {field}}}]' for field in fields),
        *[
            "[]",
            "null",
            "[null]",
            "[{}, null]",
            "[[]]",
            "[]}\0",
            '[]}{"plain_records":[]',
            None,
        ],
    ]
    offsets_df = spark.range(len(bodies)).toDF("page_offset")
    fetched_df = paged._fetch_parsed_responses(
        offsets_df, lambda offset: (200, bodies[offset])
    )
    log_df = frame(
        spark, [make_response(i, body, i) for i, body in enumerate(bodies)], "api_pages"
    )
    actual, expected = (
        dict(pages_df.select("page_offset", "records").collect())
        for pages_df in (fetched_df, with_records(log_df))
    )
    assert [body for i, body in enumerate(bodies) if actual[i] != expected[i]] == []


def test_retried_pull_requests_only_failed_pages(spark, tmp_path):
    source = PagedSource(write_page_files(tmp_path, claims(12), 5, 20), 5, row_limit=25)
    log_path = str(tmp_path / "log")
    (tmp_path / "5-5.json").write_text('[{"cut off')
    initial_df = pull(spark, source, log_path, pull_id=7)
    assert_same_rows(
        initial_df.where("http_status IS NULL").select("page_offset"), [(20,)]
    )
    assert collect_tuples(refetch_plan(initial_df)) == [(7, 5, 5, 5, 1)]

    write_page_files(tmp_path, claims(12), 5, 20)
    for _ in range(2):
        retried_df = pull(spark, source, log_path, pull_id=7)
        requests_df = retried_df.orderBy("request_id").select(
            "request_id", "page_offset"
        )
        assert collect_tuples(requests_df) == [
            (1, 0),
            (2, 5),
            (3, 10),
            (4, 15),
            (5, 20),
            (7, 5),
        ]
    assert steps.ingest(spark, retried_df, str(tmp_path / "raw")) == 12


def test_large_pages_are_logged_in_small_row_groups(spark, tmp_path):
    size = RECORDS_PER_ROW_GROUP // 2
    limit = RECORDS_PER_ROW_GROUP * 3
    source = PagedSource(
        write_page_files(tmp_path, [], size, limit), size, limit, requests_at_once=1
    )
    pull(spark, source, str(tmp_path / "log"), pull_id=1)
    (file,) = list_data_files(tmp_path / "log")
    assert pq.read_metadata(file).num_row_groups == 3


class Page(io.BytesIO):
    status = 200


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a function that mocks urlopen with a status sequence and returns the requested URLs."""

    def mock_responses(*statuses: int | None) -> list[str]:
        requested_urls = []

        def fake_urlopen(url, timeout):
            status = statuses[len(requested_urls)]
            requested_urls.append(url)
            if status is None:
                raise TimeoutError
            if status != 200:
                raise urllib.error.HTTPError(url, status, "refused", None, None)
            return Page(b"[]")

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requested_urls

    return mock_responses


def test_fetch_retries_on_timeout_and_rate_limit(answer_with):
    requested_urls = answer_with(None, 429, 200)
    source = PagedSource("https://source.invalid/claims?year=1", 5, backoff_seconds=0)
    assert source.fetch(10) == (200, "[]")
    assert (
        requested_urls == ["https://source.invalid/claims?year=1&size=5&offset=10"] * 3
    )


@pytest.mark.parametrize("statuses", [(404,), (500, 502, 503)])
def test_fetch_raises_on_permanent_error_or_exhausted_retries(answer_with, statuses):
    requested_urls = answer_with(*statuses)
    with pytest.raises(urllib.error.HTTPError):
        PagedSource("https://source.invalid/claims", backoff_seconds=0).fetch(0)
    assert len(requested_urls) == len(statuses)


@pytest.mark.parametrize("status", [503, None])
def test_try_fetch_returns_failure_status_when_available(answer_with, status):
    answer_with(status)
    assert PagedSource("https://source.invalid/claims", attempts=1).try_fetch(0) == (
        status,
        None,
    )
