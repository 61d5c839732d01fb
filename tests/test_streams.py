"""Tests that streaming output is unaffected by micro-batch boundaries and crashes."""

import random

import pytest

from claimforge import storage
from claimforge.session import settings
from claimforge.sources import snapshots
from claimforge.sources.tables import stream_table
from claimforge.statements import load_statement, list_statement_names
from claimforge.streaming import claims, ledger, queries
from claimforge.streaming.runner import deduplicate_revisions
from tests.datasets import (
    make_edge_case_tables,
    make_claim,
    append_table_file,
    make_revision,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_executed_plan,
    count_scanned_rows,
    inject_crash,
)


def delete_last_commit(checkpoint_dir) -> None:
    """Delete the latest commit file to simulate a crash between a batch's writes and its commit."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", list_statement_names("streaming"))
def test_handles_out_of_order_records_and_batch_replays(spark, tmp_path, name):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    source_table = "api_pages" if name == "stream_page_ingest" else "claim_revisions"
    source_rows = tables.pop(source_table)
    random.Random(5).shuffle(source_rows)
    write_tables(data_dir, **tables)

    for batch_index in range(3):
        append_table_file(data_dir, source_table, source_rows[batch_index::3])
        result = getattr(queries, name)(spark, str(data_dir), str(output_dir))
        expected = run_duckdb_query(str(data_dir), load_statement("streaming", name))
        assert_same_rows(
            result, expected, 1e-8 if name == "stream_score_claims" else 0.0
        )
        delete_last_commit(next(output_dir.glob("*_checkpoint")))


@pytest.mark.parametrize(
    ("name", "owner", "step"),
    [
        ("stream_revenue_by_state", snapshots, "parquet_sink"),
        ("stream_provider_upsert", storage, "write_note"),
        ("stream_daily_intake", storage, "write_note"),
    ],
)
def test_interrupted_batch_is_reprocessed_on_restart(
    spark, tmp_path, name, owner, step
):
    data_dir = write_tables(
        tmp_path / "data", raw_claims=[make_claim(), make_claim(provider_id=2)]
    )

    def run_stream():
        return getattr(queries, name)(spark, data_dir, str(tmp_path / "output"))

    run_stream()
    append_table_file(
        tmp_path / "data", "claim_revisions", [make_revision(1, state="BB")]
    )
    with inject_crash(owner, step), pytest.raises(
        Exception, match="stopped by the test"
    ):
        run_stream()
    assert_same_rows(
        run_stream(), run_duckdb_query(data_dir, load_statement("streaming", name))
    )


@pytest.mark.parametrize("name", list_statement_names("streaming"))
def test_stream_starts_with_empty_source_dir(spark, tmp_path, name):
    append_table_file(tmp_path, "raw_claims", [make_claim()])
    for table in ("claim_revisions", "api_pages"):
        (tmp_path / f"{table}.parquet").mkdir()
    starts_from_extract = name in ("stream_provider_upsert", "stream_revenue_by_state")
    assert getattr(queries, name)(spark, str(tmp_path)).count() == int(
        starts_from_extract
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    table_path = str(tmp_path / "table")
    revisions_df = stream_table(spark, data_dir, "claim_revisions")
    stream = claims.append_clean_claims(
        revisions_df, table_path, str(tmp_path / "state"), every="1 second"
    )
    try:
        for rows in (
            [make_revision(1)],
            [make_revision(1), make_revision(2, hours=-9000)],
        ):
            append_table_file(tmp_path / "data", "claim_revisions", rows)
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(spark.read.parquet(table_path).select("revision_id"), [(1,), (2,)])


def test_duplicates_are_prefiltered_by_id_before_shuffle(spark):
    duplicates_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id % 3 AS revision_id", "'x' AS state"
    )
    deduped_df = deduplicate_revisions(duplicates_df)
    assert_same_rows(deduped_df, [(revision_id, "x") for revision_id in range(3)])
    assert get_executed_plan(deduped_df).index("Exchange") < get_executed_plan(
        deduped_df
    ).index("ArrowEvalPython")


def test_small_batch_reads_and_writes_few_ledger_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_claims=[make_claim(provider_id=i) for i in range(10_000)],
        claim_revisions=[
            make_revision(i, provider_id=i, state="BB") for i in (7, 5_000, 9_999)
        ],
    )
    with settings(spark, {"spark.claimforge.minPieceRows": "100"}):
        totals = queries.stream_revenue_by_state(spark, data_dir, str(tmp_path))
    assert_same_rows(
        totals,
        run_duckdb_query(
            data_dir, load_statement("streaming", "stream_revenue_by_state")
        ),
    )

    revenue_ledger = ledger.RevenueLedger(spark, str(tmp_path / "revenue_ledger"))
    written_df = spark.read.parquet(f"{revenue_ledger.path}/positions/0")
    assert written_df.count() == 3
    positions_df = revenue_ledger.booked_positions(written_df, batch_id=1)
    assert positions_df.count() == 6 and count_scanned_rows(positions_df) < 1_000


def test_ledger_totals_are_correct_after_slot_reuse(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "BATCHES_PER_CYCLE", 2)
    data_dir = write_tables(
        tmp_path / "data", raw_claims=[make_claim(provider_id=i) for i in range(3)]
    )
    for revision_id, (provider_id, hours) in enumerate(
        [(0, 5), (1, 1), (1, 2), (2, 1), (0, 4), (1, 3)]
    ):
        revision = make_revision(
            revision_id, hours, provider_id=provider_id, state=f"S{revision_id}"
        )
        append_table_file(tmp_path / "data", "claim_revisions", [revision])
        totals = queries.stream_revenue_by_state(spark, data_dir, str(tmp_path))
    assert_same_rows(totals, [(state, 1, 800.0) for state in ("S0", "S3", "S5")])
    assert len(list((tmp_path / "revenue_ledger" / "positions").iterdir())) == 4
