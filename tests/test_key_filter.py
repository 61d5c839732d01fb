"""Tests that prefiltering on join keys gives the same results as plain joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from claimforge.operators import key_filter
from claimforge.operators.skew import equi_join
from claimforge.session import create_small_df
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.mark.parametrize("max_words", [1, key_filter.MAX_WORDS], ids=["full", "roomy"])
def test_matches_plain_joins_with_nulls_duplicates_and_saturated_filter(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    pairs = [
        (number, code)
        for number in (None, *range(-100, 100))
        for code in (None, "", "a")
    ]
    left_df = create_small_df(
        spark, [*pairs, *pairs, (2**40, "a")], "number long, code string"
    )
    right_df = create_small_df(spark, pairs[::7] * 2, "number int, code string")
    keys = left_df.columns
    assert_same_rows(
        key_filter.anti_join(left_df, right_df, keys),
        left_df.join(right_df, keys, "anti"),
    )
    filtered_df = key_filter.prefilter_for_join(left_df, right_df, keys)
    assert_same_rows(
        equi_join(filtered_df, right_df, keys), equi_join(left_df, right_df, keys)
    )


@pytest.mark.parametrize("count", [0, 5_000])
def test_prefilter_keeps_all_matches_with_few_false_positives(spark, count):
    filtered_df = key_filter.prefilter_for_join(
        spark.range(100_000), spark.range(count), ["id"]
    )
    match_count, passed_count = filtered_df.agg(
        count_if(col("id") < count), F.count("*")
    ).first()
    assert match_count == count and passed_count < count + 1_000
