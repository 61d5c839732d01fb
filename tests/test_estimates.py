"""Tests that sketch-based estimates match exact results within their error bounds."""

import math
from collections import defaultdict

import pytest

from claimforge.operators.queries import approx_column_cardinality
from claimforge.reports import distributions, queries
from claimforge.sources.tables import read_clean_claims
from tests.support import run_duckdb_query


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_column_cardinality_is_within_tolerance(spark, data_dir):
    raw_claims = run_duckdb_query(data_dir, "FROM raw_claims")
    estimates = approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == raw_claims.column_names
    for name, value_count, estimate in estimates:
        values = raw_claims[name].drop_null().to_pylist()
        assert value_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_payment_quantiles_are_within_rank_error(spark, data_dir):
    payments_by_type = defaultdict(list)
    for row in (
        read_clean_claims(spark, data_dir)
        .dropna(subset="avg_medicare_payment")
        .collect()
    ):
        payments_by_type[row.provider_type].append(row.avg_medicare_payment)
    estimates = queries.approx_payment_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(payments_by_type)
    for row in estimates:
        values = sorted(payments_by_type[row.provider_type])
        n = row.claim_rows
        assert n == len(values)
        for name, p in distributions.PAYMENT_QUANTILES.items():
            min_rank = max(1, math.floor((p - 0.001) * n))
            max_rank = math.ceil((p + 0.001) * n)
            assert row[name] in values[min_rank - 1 : max_rank]


def test_provider_reach_at_every_grain(spark, data_dir):
    groups = defaultdict(list)
    claims_df = read_clean_claims(spark, data_dir).select(
        "provider_id", "hcpcs_code", "state"
    )
    for provider_id, code, state in claims_df.dropna().collect():
        groups["code_state", code, state].append(provider_id)
        groups["code", code, None].append(provider_id)
        groups["state", None, state].append(provider_id)
        groups["all", None, None].append(provider_id)
    estimates = queries.approx_provider_reach(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        provider_ids = groups[row[:3]]
        assert row.claim_rows == len(provider_ids)
        assert row.approx_providers == pytest.approx(len(set(provider_ids)), rel=0.1)


def test_merging_sketches_does_not_double_count_providers(spark, awkward_dir):
    sketches_df = distributions.build_provider_sketches(
        read_clean_claims(spark, awkward_dir)
    )
    single, merged = (
        distributions.provider_reach(df).where("grain = 'all'").first()
        for df in (sketches_df, sketches_df.union(sketches_df))
    )
    assert merged.claim_rows == 2 * single.claim_rows
    assert merged.approx_providers == single.approx_providers
