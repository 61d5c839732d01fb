"""Tests for the processed zone: full overwrites, partition pruning and per-partition rewrites."""

from collections import defaultdict

import pytest

from claimforge.operators.cleaning import clean_claims, standardize
from claimforge.revisions.merge import merge_into_zone
from claimforge.sources import partitioned, zone
from claimforge.sources.queries import processed_partition_manifest
from claimforge.sources.tables import read_clean_claims
from tests.datasets import make_large_claims, make_claim, frame, make_revision
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    shuffles_less_than,
    inject_crash,
)

SPECIAL_CHAR_PROVIDER_TYPE = "a/b: 'c' \"d\" 5%25=${e}\\"


@pytest.fixture
def processed(spark, tmp_path):
    return zone.ProcessedZone(spark, str(tmp_path))


def populate_partitions(processed, *partitions) -> None:
    """Overwrite the zone with one claim per partition tuple, using provider IDs starting at 0."""
    rows = [
        make_claim(provider_id=i, provider_type=t, state=s)
        for i, (t, s) in enumerate(partitions)
    ]
    processed.overwrite(clean_claims(frame(processed.spark, rows)))


def list_partition_dirs(path) -> set[str]:
    return {
        str(directory.relative_to(path))
        for directory in path.glob("provider_type=*/**/")
    }


def test_partition_values_round_trip_and_empty_strings_use_null_partition(processed):
    populate_partitions(
        processed,
        (SPECIAL_CHAR_PROVIDER_TYPE, "01"),
        ("T ", "NA"),
        ("t", None),
        ("t", ""),
    )
    assert_same_rows(
        processed.manifest(),
        [
            (SPECIAL_CHAR_PROVIDER_TYPE, "01", 1, 1, 800.0, 1),
            ("T ", "NA", 1, 1, 800.0, 1),
            ("t", None, 2, 2, 1600.0, 1),
        ],
    )
    assert_same_rows(processed.read().select("state_col"), zip(["01", "NA", None, ""]))


@pytest.mark.parametrize(
    "unfit", ["/" * 90, "x._COPYING_", "__HIVE_DEFAULT_PARTITION__"]
)
def test_path_unsafe_partition_values_can_be_written_read_and_merged(
    spark, processed, unfit
):
    populate_partitions(processed, (unfit, unfit), (unfit, None), ("A", unfit))
    assert_same_rows(
        processed.read_state(unfit).select("provider_type"), [(unfit,), ("A",)]
    )

    revisions_df = frame(
        spark, [make_revision(1, provider_id=0, state=unfit)], "claim_revisions"
    )
    report = merge_into_zone(processed, standardize(revisions_df))
    assert_same_rows(
        report.select("provider_type", "state", "rows_after"),
        [
            (unfit, unfit, 0),
            (unfit, None, 1),
            ("A", unfit, 1),
            ("General Care", unfit, 1),
        ],
    )


def test_manifest_accounts_for_every_clean_claim(spark, awkward_dir):
    rows_by_partition = defaultdict(list)
    for row in read_clean_claims(spark, awkward_dir).collect():
        rows_by_partition[row.provider_type or None, row.state or None].append(row)

    manifest = processed_partition_manifest(spark, awkward_dir).collect()
    assert len(manifest) == len(rows_by_partition)
    for entry in manifest:
        rows = rows_by_partition[entry.provider_type, entry.state]
        payments = [
            row.total_medicare_payment
            for row in rows
            if row.avg_medicare_payment is not None
        ]
        assert 1 <= entry.file_count <= entry.row_count == len(rows)
        assert entry.provider_count == len({row.provider_id for row in rows} - {None})
        assert entry.total_payment == (round(sum(payments), 2) if payments else None)


def test_overwrite_removes_stale_partitions(processed, tmp_path):
    populate_partitions(processed, ("A", "AA"), ("A", "BB"), ("B", "AA"))
    populate_partitions(processed, ("A", "BB"))
    assert list_partition_dirs(tmp_path) == {
        "provider_type=A",
        "provider_type=A/state=BB",
    }
    assert len(list_data_files(tmp_path)) == 1


def test_read_state_prunes_other_partitions(processed, tmp_path):
    populate_partitions(processed, ("A", "AA"), ("A", "BB"), ("B", "AA"))
    # Corrupt this file so that the read fails unless its partition is pruned.
    list_data_files(tmp_path / "provider_type=A" / "state=BB").pop().write_bytes(
        b"no Parquet at all"
    )
    assert_same_rows(processed.read_state("AA").select("provider_id"), [(0,), (2,)])


@pytest.fixture
def revisions(spark, processed):
    """Return revisions that skip provider 0, move 1 and 2 to another partition, delete 3 and insert 9."""
    populate_partitions(
        processed,
        ("A", "AA"),
        ("A", None),
        (SPECIAL_CHAR_PROVIDER_TYPE, "AA"),
        ("B", "BB"),
        ("B", "BB"),
    )
    rows = [
        make_revision(1, provider_id=1, provider_type="B", state="BB"),
        make_revision(2, provider_id=2, provider_type="B", state="BB"),
        make_revision(3, provider_id=3, total_services=0),
        make_revision(4, provider_id=9, provider_type="B", state="CC"),
    ]
    return standardize(frame(spark, rows, "claim_revisions"))


def assert_revised(processed, path) -> None:
    assert_same_rows(
        processed.read().select("provider_id", "state"),
        [(0, "AA"), (1, "BB"), (2, "BB"), (4, "BB"), (9, "CC")],
    )
    assert list_partition_dirs(path) == {
        "provider_type=A",
        "provider_type=A/state=AA",
        "provider_type=B",
        "provider_type=B/state=BB",
        "provider_type=B/state=CC",
    }


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    processed, revisions, tmp_path
):
    unaffected_files = list_data_files(tmp_path / "provider_type=A" / "state=AA")
    for _ in range(2):
        files_before = list_data_files(tmp_path)
        merge_into_zone(processed, revisions)
        assert_revised(processed, tmp_path)
        assert files_before & list_data_files(tmp_path) == unaffected_files


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (partitioned.storage, "write_note"),
        (partitioned, "parquet_partitioned_sink"),
        (partitioned.PartitionedTable, "_overwrite_with_nothing"),
    ],
    ids=["while staging", "before the swap", "during the swap"],
)
def test_interrupted_merge_completes_on_retry(
    processed, revisions, tmp_path, owner, step
):
    with inject_crash(owner, step), pytest.raises(SimulatedCrash):
        merge_into_zone(processed, revisions)
    merge_into_zone(processed, revisions)
    assert_revised(processed, tmp_path)


def test_merge_copies_large_files_without_shuffle_and_compacts_small_files(
    spark, processed
):
    rows = [
        *make_large_claims(2_000, 2_000, "hcpcs_desc"),
        make_claim(provider_id=-1, state="ZZ"),
    ]
    processed.overwrite(clean_claims(frame(spark, rows)))
    revisions_df = frame(
        spark, [make_revision(1, provider_id=0, state="ZZ")], "claim_revisions"
    )
    with shuffles_less_than(spark, 1_000_000):
        merge_into_zone(processed, standardize(revisions_df))
    expected = clean_claims(
        frame(spark, [make_claim(provider_id=0, state="ZZ"), *rows[1:]])
    )
    assert_same_rows(processed.read(), expected)
    small_partition = processed.manifest().where("state = 'ZZ'")
    assert_same_rows(small_partition.select("row_count", "file_count"), [(2, 1)])
