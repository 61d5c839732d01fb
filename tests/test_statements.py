"""Tests that compare query results with their reference SQL statements run in DuckDB."""

from importlib import import_module

import pytest

from claimforge.cli import QUERY_PACKAGES
from claimforge.session import settings
from claimforge.statements import load_statement, list_statement_names
from tests.support import assert_same_rows, run_duckdb_query

QUERIES = {
    name: package
    for package in QUERY_PACKAGES
    for name in list_statement_names(package)
}

# These sum or divide doubles, so rounding depends on evaluation order. All others must match exactly.
FLOAT_TOLERANCE_QUERIES = {
    "baseline_payment_models",
    "cross_validate_linear_model",
    "facility_office_gap",
    "feature_drift",
    "holdout_error_by_type",
    "linear_models_per_type",
    "linear_payment_model",
    "measure_correlations",
    "payment_ratio_histogram",
    "procedure_market_concentration",
    "procedure_price_percentiles",
    "profile_raw_claims",
    "provider_case_mix_index",
    "stream_score_claims",
    "top_procedures",
}
QUERIES_REQUIRING_TRAINING_DATA = {
    "full_refresh",
    "holdout_error_by_type",
    "linear_payment_model",
    "stream_score_claims",
}


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    package = QUERIES[name]
    result = getattr(import_module(f"claimforge.{package}.queries"), name)(
        spark, data_dir
    )
    expected = run_duckdb_query(data_dir, load_statement(package, name))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected, 1e-8 if name in FLOAT_TOLERANCE_QUERIES else 0.0)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_cases_with_skewed_keys(spark, awkward_dir, as_if_huge, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REQUIRING_TRAINING_DATA:
        with pytest.raises(ValueError, match="no training examples"):
            assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert_query_matches_sql(spark, name, empty_dir)
