"""Tests for extract comparison, using rows with hand-computed differences."""

import re

import pytest

from claimforge.revisions.extracts import compare_extracts, revenue_change_bridge
from tests.datasets import make_large_claims, make_claim, frame
from tests.support import assert_same_rows, get_executed_plan, shuffles_less_than


@pytest.mark.usefixtures("as_if_huge")
def test_compares_claims_as_multisets_and_columns_as_sets(spark):
    cases = {
        None: ([{"city": None}], [{"city": ""}]),
        1: ([{}, {"city": "B"}], [{"city": "B"}, {}]),
        2: ([{}] * 30, [{}]),
        3: ([{}], [{"total_beneficiaries": 10}]),
        4: ([], [{}]),
        5: (
            [{}],
            [{"hcpcs_desc": "other", "total_services": 3.0, "rndrng_prvdr_mi": "Q"}],
        ),
        6: ([{"avg_medicare_payment": 0.0}], [{"avg_medicare_payment": -0.0}]),
        7: ([{"city": "B"}, {"state": "ZZ"}], [{"city": "B", "state": "ZZ"}, {}]),
    }
    before, after = (
        frame(
            spark,
            [
                make_claim(provider_id=key, **row)
                for key in cases
                for row in cases[key][side]
            ],
        )
        for side in (0, 1)
    )
    assert_same_rows(
        compare_extracts(before, after).drop("hcpcs_code", "place_of_service"),
        [
            (None, "changed", 1, 1, "rndrng_prvdr_city"),
            (2, "changed", 30, 1, ""),
            (3, "removed", 1, 0, None),
            (4, "added", 0, 1, None),
            (5, "changed", 1, 1, "hcpcs_desc,rndrng_prvdr_mi,tot_srvcs"),
            (7, "changed", 2, 2, ""),
        ],
    )


def test_revenue_bridge_separates_business_volume_and_price_effects(spark):
    def make_row(provider_id, provider_type, services, price):
        amounts = {"total_services": services, "avg_medicare_payment": price}
        return make_claim(
            provider_id=provider_id, provider_type=provider_type, **amounts
        )

    before = [
        make_row(1, "A", 10, 5),
        make_row(2, "A", 1, 7),
        make_row(3, "A", 1, None),
        make_row(None, "A", 1, 9),
    ]
    after = [
        make_row(1, "A", 8, 6),
        make_row(1, "A", 4, 6),
        make_row(2, None, 1, 8),
        make_row(3, "A", 1, 3),
    ]
    assert_same_rows(
        revenue_change_bridge(frame(spark, before), frame(spark, after)),
        [("A", 57.0, 3.0, 7.0, 10.0, 12.0, 75.0), (None, 0.0, 8.0, 0.0, 0.0, 0.0, 8.0)],
        1e-12,
    )


@pytest.mark.usefixtures("as_if_huge")
def test_revenue_bridge_matches_extracts_in_one_shuffle(spark):
    types = {1: ([None], [None]), 2: ([None], []), 3: ([], ["A"]), 4: ([None], ["B"])}
    before, after = (
        frame(
            spark,
            [
                make_claim(provider_id=i, provider_type=provider_type)
                for i in types
                for provider_type in types[i][side]
            ]
            + [
                make_claim(
                    provider_id=5,
                    provider_type="CD"[side],
                    avg_medicare_payment=side or None,
                )
            ],
        )
        for side in (0, 1)
    )
    bridge_df = revenue_change_bridge(before, after)
    revenue = float(make_claim()["tot_srvcs"])
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*hcpcs_code", get_executed_plan(bridge_df)
            )
        )
        == 1
    )
    assert_same_rows(
        bridge_df,
        [
            (None, 2400.0, 0.0, 1600.0, 0.0, 0.0, 800.0),
            ("A", 0.0, 800.0, 0.0, 0.0, 0.0, 800.0),
            ("B", 0.0, 800.0, 0.0, 0.0, 0.0, 800.0),
            ("D", 0.0, revenue, 0.0, 0.0, 0.0, revenue),
        ],
    )


def test_unchanged_claim_values_are_not_shuffled(spark):
    unchanged_rows = make_large_claims(2_000, 2_000)
    before = frame(
        spark,
        [
            *unchanged_rows,
            make_claim(provider_id=-1, city="A", rndrng_prvdr_cntry=None),
        ],
    )
    after = frame(
        spark,
        [
            *unchanged_rows,
            make_claim(provider_id=-1, city=None, rndrng_prvdr_cntry="A"),
        ],
    )
    with shuffles_less_than(spark, 1_000_000):
        diff_df = compare_extracts(before, after).select(
            "provider_id", "changed_columns"
        )
        assert_same_rows(diff_df, [(-1, "rndrng_prvdr_city,rndrng_prvdr_cntry")])
