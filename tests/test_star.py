"""Tests for the star schema and dashboard reports, using handcrafted rows."""

import json

from claimforge.operators.cleaning import clean_claims
from claimforge.operators.star import build_star_schema, star_join
from claimforge.reports import queries, revenue
from tests.datasets import make_claim, frame
from tests.support import assert_same_rows, collect_tuples


def make_star_schema(spark, *rows):
    return build_star_schema(clean_claims(frame(spark, list(rows))))


def paid(amount, **overrides):
    return make_claim(total_services=1.0, avg_medicare_payment=amount, **overrides)


def test_provider_deduplication_uses_single_row_and_preserves_revenue(spark):
    fact, providers, _ = make_star_schema(
        spark,
        paid(10, city="Zed", state="AA"),
        paid(20, city="Alpha", state="ZZ"),
        paid(40, city=None, total_beneficiaries=1),
    )
    assert collect_tuples(providers.select("city", "state")) == [("Alpha", "ZZ")]
    assert collect_tuples(revenue.top_states(fact, providers)) == [("ZZ", 30.0)]


def test_code_with_two_places_of_service_has_two_facts_and_one_dimension_row(spark):
    star = make_star_schema(
        spark, make_claim(place_of_service="O"), make_claim(place_of_service="F")
    )
    assert star.fact_claims.count() == 2
    assert collect_tuples(star.dim_procedure) == [("00100", "Sample visit", "N", "F")]


def test_star_join_drops_facts_without_matching_provider(spark):
    fact = make_star_schema(
        spark, *(make_claim(provider_id=i) for i in (1, 2, None))
    ).fact_claims
    providers = make_star_schema(
        spark, make_claim(provider_id=1), make_claim(provider_id=None)
    ).dim_provider
    assert collect_tuples(star_join(fact, providers).select("provider_id")) == [(1,)]


def test_top_k_breaks_ties_by_name_and_sorts_nulls_last(spark):
    expected = [
        ("z", 9.0),
        ("B", 5.0),
        ("a", 5.0),
        (None, 5.0),
        ("loss", -1.0),
        ("A", None),
    ]
    rows = [
        paid(total, provider_id=-i, provider_type=name)
        for i, (name, total) in enumerate(expected)
    ]
    fact, providers, _ = make_star_schema(spark, *reversed(rows))
    assert collect_tuples(revenue.top_provider_types(fact, providers)) == expected
    assert (
        collect_tuples(revenue.top_provider_types(fact, providers, k=2)) == expected[:2]
    )


def test_publish_dashboard_overwrites_files_with_top_ten_in_rank_order(spark, tmp_path):
    def publish(*rows):
        return revenue.publish_dashboard(
            *make_star_schema(spark, *rows)[:2], str(tmp_path)
        )

    def read_records(report):
        files = sorted((tmp_path / report).glob("part-*"))
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    long_name = 'A "very" long provider type'
    publish(paid(1000, state="stale"))
    feed = publish(
        paid(100, provider_id=100, state=None, provider_type=None),
        *(
            paid(i, provider_id=i, state=f"S{i}", provider_type=long_name)
            for i in range(12)
        ),
    )

    assert read_records("state") == [
        {"state": None, "total_payment": 100},
        *({"state": f"S{i}", "total_payment": i} for i in range(11, 2, -1)),
    ]
    by_type = feed.where("report = 'provider_type'").orderBy("rank_no")
    assert read_records("provider_type") == [
        json.loads(row.json_record) for row in by_type.collect()
    ]
    assert_same_rows(
        by_type.select("rank_no", "group_value", "label", "total_payment"),
        [(1, None, None, 100.0), (2, long_name, long_name[:20] + "...", 66.0)],
    )


def test_dashboard_feed_matches_both_top_k_queries(spark, awkward_dir):
    feed = queries.dashboard_json_feed(spark, awkward_dir).orderBy("rank_no")
    for query in (queries.top_provider_types, queries.top_states):
        expected = query(spark, awkward_dir)
        feed_rows = feed.where(feed.report == expected.columns[0]).collect()
        assert [
            json.loads(row.json_record) for row in feed_rows
        ] == expected.toArrow().to_pylist()
