"""Tests for provider charge effects and segments against brute-force pandas references."""

import numpy as np
import pytest

from claimforge.ml import queries
from claimforge.sources.tables import read_clean_claims
from tests.datasets import make_claim, write_tables
from tests.support import assert_same_rows


def test_charge_effects_match_ten_backfitting_iterations(
    spark, awkward_dir, as_if_huge
):
    keys = ["provider_id", "hcpcs_code"]
    claims = read_clean_claims(spark, awkward_dir).dropna(subset=keys).toPandas()
    log_charge = np.log(claims.avg_submitted_charge)
    provider_effect = 0.0
    for _ in range(10):
        code_effect = (
            (log_charge - provider_effect).groupby(claims.hcpcs_code).transform("mean")
        )
        provider_effect = (
            (log_charge - code_effect).groupby(claims.provider_id).transform("mean")
        )
    expected = (
        np.exp(provider_effect).groupby(claims.provider_id).agg(["size", "first"])
    )
    actual = queries.provider_charge_effects(spark, awkward_dir)
    assert_same_rows(actual, expected.itertuples(), 1e-9)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_cover_every_provider(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = queries.provider_segments(spark, data_dir)

    claims = read_clean_claims(spark, data_dir).dropna(subset="provider_id").toPandas()
    claims["charged"] = claims.total_services * claims.avg_submitted_charge
    by_provider = claims.groupby("provider_id")
    profiles = by_provider.total_services.agg(["size", "sum"])
    expected = profiles.assign(
        price=by_provider.charged.sum() / profiles["sum"]
    ).itertuples()
    assert_same_rows(result.drop("segment"), expected, 1e-9)

    providers = result.toPandas()
    log_features = np.log(
        providers[["claim_rows", "total_services", "charge_per_service"]]
    )
    points = (log_features - log_features.mean()) / log_features.std()
    centroids = points.groupby(providers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(points)), centroids.index.get_indexer(providers.segment)
    ]
    assert set(providers.segment) <= set(range(8))
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.45 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("count", [0, 1, 20])
def test_identical_providers_share_segment_and_have_unit_charge_factor(
    spark, tmp_path, count
):
    data_dir = write_tables(
        tmp_path, raw_claims=[make_claim(provider_id=i) for i in range(count)]
    )
    segments = queries.provider_segments(spark, data_dir).select("segment")
    factors = queries.provider_charge_effects(spark, data_dir).select("charge_factor")
    assert_same_rows(segments, [(0,)] * count)
    assert_same_rows(factors, [(1.0,)] * count, 1e-12)
