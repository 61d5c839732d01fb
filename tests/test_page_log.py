"""Tests for API response validation. All bodies are synthetic; most are deliberately malformed."""

import json

import pytest
from pyspark.sql.functions import array_size

from claimforge.sources import page_log
from claimforge.sources.queries import api_pull_audit, api_refetch_plan
from tests.datasets import make_claim, frame, make_response
from tests.support import assert_same_rows

PAGE = ' [{"HCPCS_Cd": "a\\"\\u00e9\\n", "Note": "\\\\x"}, {}, {"Tot_Benes": null}]\n'


def mutations(text: str) -> list[str]:
    """Return prefixes, suffixes and single-character deletions, insertions and substitutions."""
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    replacements = ["", *"[]{},:\"\\'/ x\n\0\ufeff"]
    mutated = (
        a + char + b[skip:]
        for a, b in splits
        for char in replacements
        for skip in (0, 1)
    )
    return sorted({*mutated, *(part for split in splits for part in split)})


def record_count(body: str) -> int | None:
    try:
        page = json.loads(body)
    except ValueError:
        return None
    is_valid = isinstance(page, list) and all(
        isinstance(record, dict) for record in page
    )
    return len(page) if is_valid else None


@pytest.mark.parametrize(
    "record_type",
    [
        page_log.CLAIM_RECORD_SCHEMA,
        page_log.MAP_RECORD_SCHEMA,
        page_log.MINIMAL_RECORD_SCHEMA,
    ],
)
def test_body_is_valid_iff_it_is_a_strict_json_array_of_objects(spark, record_type):
    bodies = mutations(PAGE)
    responses_df = frame(
        spark, [make_response(i, body) for i, body in enumerate(bodies)], "api_pages"
    )
    parsed_df = page_log.with_records(responses_df, record_type)
    counts = parsed_df.select("request_id", array_size("records")).collect()
    assert len(counts) == len(bodies)
    assert [bodies[i] for i, count in counts if count != record_count(bodies[i])] == []


def test_pull_uses_latest_valid_pages_up_to_first_empty_page(spark):
    def make_page(*cities: str) -> list[dict]:
        return [make_claim(city=city) for city in cities]

    responses = [
        make_response(1, make_page("replaced")),
        make_response(2, make_page("kept", "kept")),
        make_response(3, make_page("failed"), status=500),
        make_response(4, make_page("after a gap"), offset=20),
        make_response(5, [], offset=30),
        make_response(6, make_page("after the end"), offset=40),
        make_response(7, make_page("other pull"), offset=40, pull=2),
    ]
    records_df = page_log.extract_pull_records(frame(spark, responses, "api_pages"))
    expected = ["kept", "kept", "after a gap", "other pull"]
    assert_same_rows(records_df.select("rndrng_prvdr_city"), zip(expected))


def test_refetch_plan_covers_exactly_the_incomplete_pulls(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    incomplete_df = (
        api_pull_audit(spark, data_dir).where("NOT is_complete").select("pull_id")
    )
    assert_same_rows(
        api_refetch_plan(spark, data_dir).select("pull_id").distinct(), incomplete_df
    )
