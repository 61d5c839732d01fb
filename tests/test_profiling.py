"""Tests for profiling arbitrary flat tables."""

from collections import Counter

import pytest

from claimforge.operators import profiling, queries
from claimforge.session import create_small_df
from tests.support import run_duckdb_query, collect_tuples


@pytest.fixture
def table(spark):
    return create_small_df(
        spark, [(1, "007"), (3, ""), (None, None)], "`a.b` long, code string"
    )


def test_profiles_shape_schema_and_nulls(table):
    assert collect_tuples(profiling.profile_shape(table)) == [(3, 2)]
    assert collect_tuples(profiling.profile_schema(table)) == [
        ("a.b", 1, "bigint", True),
        ("code", 2, "string", True),
    ]
    assert collect_tuples(profiling.profile_nulls(table)) == [("a.b", 1), ("code", 1)]
    assert collect_tuples(profiling.profile_nulls(table.limit(0))) == [
        ("a.b", 0),
        ("code", 0),
    ]


def test_describe_treats_numeric_strings_as_strings(table):
    assert collect_tuples(profiling.profile_describe(table)) == [
        ("a.b", 2, 2.0, pytest.approx(2**0.5), 1.0, 3.0, None, None),
        ("code", 2, None, None, None, None, "", "007"),
    ]


def test_preview_returns_complete_source_rows(spark, awkward_dir):
    preview_counts = Counter(
        collect_tuples(queries.preview_raw_claims(spark, awkward_dir))
    )
    assert preview_counts.total() == 5
    assert preview_counts <= Counter(
        collect_tuples(run_duckdb_query(awkward_dir, "FROM raw_claims"))
    )
