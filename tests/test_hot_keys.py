"""Tests that skew-aware operators match reference results and spread hot keys across tasks."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from claimforge.operators import cooccurrence, ordered, quantiles, skew
from claimforge.session import settings, create_small_df
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys: 0 (a third of the rows) and null (a sixth)."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 499 + 1)
    return spark.range(ROWS, numPartitions=16).select(
        "id", key.alias("key"), (row_id * 7919 % 1009).alias("value")
    )


@pytest.fixture
def names(spark):
    rows = [(key, f"name {key}") for key in [None, *range(0, 600, 2)]]
    return create_small_df(spark, rows, "key long, name string")


def largest_task_share(df) -> float:
    """Return the largest fraction of the rows with key 0 processed by a single task."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = df.withColumn("task", spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in rows if row.key == 0)
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_huge, skewed, names, how, nulls_match):
    condition = (
        skewed.key.eqNullSafe(names.key) if nulls_match else skewed.key == names.key
    )
    joined_df = skewed.join(names, condition, how)
    expected = (
        joined_df.select(skewed["*"], "name")
        if "name" in joined_df.columns
        else joined_df
    )
    assert_same_rows(
        skew.skew_aware_join(skewed, names, ["key"], how, nulls_match), expected
    )


def test_table_above_broadcast_threshold_is_salted(as_if_huge, skewed, names):
    joined_df = skew.skew_aware_join(skewed, names, ["key"])
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert largest_task_share(joined_df) < 0.5


def test_small_table_is_joined_without_shuffle(skewed, names):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        skew.skew_aware_join(skewed, names, ["key"])
    )


def test_find_hot_keys_returns_only_frequent_keys(as_if_huge, skewed):
    assert {row.key for row in skew.find_hot_keys(skewed, ["key"]).table.collect()} == {
        0,
        None,
    }
    assert skew.find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("group", [["key"], []])
def test_ordered_groups_scan_matches_window_functions(as_if_huge, skewed, group):
    row_id = col("id")
    nullable_id = when(col("id") % 5 > 0, col("id"))
    groups = ordered.OrderedGroups.of(skewed, group, ["value", "id"])
    actual = groups.scan(
        place=ordered.row_number(),
        total=ordered.preceding_sum(row_id),
        greatest=ordered.preceding_max(nullable_id),
        before=groups.previous(nullable_id),
        after=groups.following(nullable_id),
    ).result()

    window = Window.partitionBy(*group).orderBy("value", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "*",
        row_number().over(window),
        zeroifnull(F.sum(row_id).over(preceding_window)),
        F.max(nullable_id).over(preceding_window),
        lag(nullable_id).over(window),
        lead(nullable_id).over(window),
    )
    assert_same_rows(actual, expected)
    assert largest_task_share(actual) < 0.6


def test_quantiles_are_exact_for_ties_and_clustered_values(spark, as_if_huge):
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(500)],
        "crowded": [100 + rng.random() * 1e-7 for _ in range(500)] + [101.0],
        "tied": [5.0] * 300 + [0.0, 9.0],
        None: [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_small_df(
        spark, [*rows, ("only nulls", None)], "name string, value double"
    )
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "greatest": 1.0}
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    actual = quantiles.interpolated_quantiles(df, ["name"], "value", probabilities)
    assert_same_rows(actual, expected, 1e-13)


@pytest.mark.parametrize("min_owners", [1, 5])
@pytest.mark.parametrize("basket_items", [4, 100])
def test_pair_counts_match_brute_force_across_blocks(
    spark, monkeypatch, min_owners, basket_items
):
    monkeypatch.setattr(cooccurrence, "BASKET_ITEMS", basket_items)
    monkeypatch.setattr(cooccurrence, "BLOCK_ENTRIES", 30)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_STEP", 20)
    rng = random.Random(4)
    items = [*"abcdefghijklmnop", "", "Z", "￮", "😀"]
    owner_items = [(rng.randrange(60), rng.choice(items)) for _ in range(400)]
    owner_items += [(owner, item) for owner in range(2) for item in items]
    owner_items += [(5, "rare"), (6, "rare"), *[(7, "private"), (70, "alone")] * 9]

    owners_by_item = defaultdict(set)
    for owner, item in owner_items:
        owners_by_item[item].add(owner)
    total_owners = len(set().union(*owners_by_item.values()))
    expected = [
        (a, b, pair_count, len(owners_by_item[a]), len(owners_by_item[b]), total_owners)
        for a, b in combinations(sorted(owners_by_item), 2)
        if (pair_count := len(owners_by_item[a] & owners_by_item[b])) >= min_owners
    ]

    df = create_small_df(
        spark, [*owner_items, (None, "a"), (99, None)], "owner long, item string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_tuples(
            cooccurrence.frequent_pairs(df, "owner", "item", min_owners)
        )
    assert_same_rows(actual, expected)
