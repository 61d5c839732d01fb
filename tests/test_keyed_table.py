"""Tests for upserting versioned rows into a keyed table."""

import pyarrow.parquet as pq
import pytest

from claimforge import storage
from claimforge.operators.cleaning import clean_claims, standardize
from claimforge.revisions import merge
from claimforge.session import create_small_df
from claimforge.sources import keyed
from claimforge.sources.keyed import KeyedTable
from tests.datasets import make_claim, frame, make_revision
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    inject_crash,
)

TABLE_SCHEMA = "key long, version long, value string"
OTHER_ROWS = [(key, None, "first") for key in [None, *range(2, 40)]]
INITIAL_ROWS = [(1, None, "first"), (1, None, "first again"), *OTHER_ROWS]


@pytest.fixture
def table(spark, tmp_path):
    df = create_small_df(spark, INITIAL_ROWS, TABLE_SCHEMA)
    return KeyedTable.create(df, str(tmp_path), ["key"], ["version"])


def offer(table, *rows) -> None:
    KeyedTable.open(table.spark, table.path).merge(
        create_small_df(table.spark, rows, TABLE_SCHEMA)
    )


def test_latest_version_replaces_all_rows_for_key(table):
    offer(table, (1, 4, "older"), (1, 5, "a"), (1, 5, "b"), (99, 1, "new"))
    assert_same_rows(
        table.read(), [(1, 5, "a"), (1, 5, "b"), (99, 1, "new"), *OTHER_ROWS]
    )
    offer(table, (1, 3, "late"), (99, 2, "newer"))
    offer(table, (1, 6, "c"))
    assert_same_rows(table.read(), [(1, 6, "c"), (99, 2, "newer"), *OTHER_ROWS])


def test_merge_writes_files_only_when_rows_change(table, tmp_path):
    initial_files = list_data_files(tmp_path)
    offer(table, (1, 5, "a"))
    files_after_merge = list_data_files(tmp_path)
    assert (
        initial_files < files_after_merge
        and len(files_after_merge - initial_files) == 1
    )
    offer(
        table, (1, 5, "a"), (1, 2, "late"), (None, 9, "no key"), (2, None, "no version")
    )
    assert list_data_files(tmp_path) == files_after_merge


def test_sparse_merge_writes_only_updated_rows_without_reading_base_files(
    spark, tmp_path
):
    df = spark.range(200_000).selectExpr(
        "id AS key", "0L AS version", "'first' AS value"
    )
    table = KeyedTable.create(df, str(tmp_path), ["key"], ["version"])
    base_files = {file: file.read_bytes() for file in list_data_files(tmp_path)}
    for file in base_files:
        file.write_bytes(b"damaged on purpose, until the merge is over")
    offer(table, *((key, 1, "new") for key in range(0, 200_000, 200)))
    for file, content in base_files.items():
        file.write_bytes(content)

    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path) - {*base_files}
        )
        == 1_000
    )
    assert_same_rows(
        table.read().groupBy("value").count(), [("first", 199_000), ("new", 1_000)]
    )
    assert "SortMergeJoin" not in get_executed_plan(table.read())


def test_excess_deltas_are_merged_and_compaction_preserves_versions(table, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 2)
    for rows in (
        [(1, 1, "a"), (98, 1, "b")],
        [(1, 2, "c"), (99, 1, "d")],
        [(99, 2, "e")],
    ):
        offer(table, *rows)
    expected = [(1, 2, "c"), (98, 1, "b"), (99, 2, "e"), *OTHER_ROWS]
    assert_same_rows(table.read(), expected)
    assert storage.read_metadata_file(table.spark, f"{table.path}/_commits/3")[
        "deltas"
    ] == [3]

    with inject_crash(storage, "write_note"), pytest.raises(SimulatedCrash):
        table.compact()
    for _ in range(2):
        table.compact()
        assert "Join" not in get_executed_plan(table.read())
        offer(table, (1, 1, "late"), (99, 2, "e"))
        assert_same_rows(table.read(), expected)


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(table):
    with inject_crash(storage, "write_note"), pytest.raises(SimulatedCrash):
        offer(table, (1, 5, "a"))
    assert_same_rows(table.read(), INITIAL_ROWS)
    offer(table, (1, 5, "a"))
    assert_same_rows(table.read(), [(1, 5, "a"), *OTHER_ROWS])


def test_older_revision_does_not_restore_deleted_fact(spark, tmp_path):
    clean_df = clean_claims(
        frame(spark, [make_claim(), make_claim(), make_claim(provider_id=2)])
    )
    facts = merge.store_facts(clean_df, str(tmp_path))
    for revision in (
        make_revision(2, hours=2, total_services=0),
        make_revision(1, hours=1),
    ):
        merge.merge_into_facts(
            facts, standardize(frame(spark, [revision], "claim_revisions"))
        )
    assert_same_rows(
        merge.read_current_facts(facts).select("provider_id", "revision_id"),
        [(2, None)],
    )
