"""End-to-end tests that run CLI commands in sequence, as a scheduler would."""

import json
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from claimforge import cli
from claimforge.ml.models import PAYMENT_MODELS
from claimforge.sources.csv_files import land_raw_csv
from tests.datasets import make_claim, frame, make_priced_claims, write_page_files
from tests.support import SMALL_MODELS


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command with small ensembles and returns its stdout."""

    def run(*args) -> str:
        with patch.dict(PAYMENT_MODELS, SMALL_MODELS):
            cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def records(output: str) -> list[dict]:
    return [json.loads(line) for line in output.splitlines()]


def test_end_to_end_from_ingestion_to_scoring(command, tmp_path, database):
    source_url = write_page_files(
        tmp_path, make_priced_claims(30, lambda a, b, c: c / 2), 20, 60
    )
    raw_dir, curated_dir, runs_dir, feed_dir = (
        tmp_path / name for name in ("raw", "curated", "runs", "feed")
    )

    pagination_args = "--address", source_url, "--page-size", 20, "--row-limit", 60
    ingest_output = command("ingest", raw_dir, *pagination_args, "--json")
    assert records(ingest_output) == [{"row_count": 30}]

    preview, statistics = command("profile", raw_dir).split("column_name")
    assert preview.count("Sampleton") == 5 and "avg_mdcr_stdzd_amt" in statistics

    transform_output = command(
        "transform", raw_dir, tmp_path / "processed", curated_dir, "--json"
    )
    assert records(transform_output) == [{"row_count": 30, "column_count": 25}]
    loaded_tables = records(command("load", curated_dir, database, "--json"))
    assert [table["row_count"] for table in loaded_tables] == [30, 30, 1]

    sql_output = command(
        "sql", database, "SELECT count(*) AS n FROM dim_provider", "--json"
    )
    assert records(sql_output) == [{"n": 30}]

    command("train", f"{database}.fact_claims", runs_dir)
    assert [
        run["is_best"] for run in records(command("board", runs_dir, "--json"))
    ] == [1, 0, 0]
    score_output = command(
        "score", curated_dir / "fact_claims", runs_dir, tmp_path / "scored", "--json"
    )
    assert records(score_output) == [{"model": "linear_regression", "count": 30}]

    command("dashboard", curated_dir, feed_dir, "--runs", runs_dir)
    assert (
        records(next((feed_dir / "state").glob("part-*")).read_text())[0]["state"]
        == "AA"
    )
    assert (
        records(next((feed_dir / "models").glob("part-*")).read_text())[0]["r2_text"]
        == "1.0000"
    )


def test_refresh_from_pulled_page_log(command, tmp_path, database):
    source_url = write_page_files(
        tmp_path, make_priced_claims(30, lambda a, b, c: c / 2), 20, 60
    )
    log_dir = tmp_path / "log"
    pagination_args = ("--address", source_url, "--page-size", 20)
    assert records(command("pull", log_dir, *pagination_args, "--json"))[0][
        "is_complete"
    ]

    output = command(
        "refresh", tmp_path, "--page-log", log_dir, "--database", database, "--json"
    )
    counts = {row["output_name"]: row["row_count"] for row in records(output)}
    assert (len(counts), counts["fact_claims"], counts["model_runs"]) == (8, 30, 3)


def test_inspects_compares_and_reloads_raw_extracts(spark, command, tmp_path, database):
    outlier_claim = make_claim(
        provider_id=2, avg_submitted_charge=1.2e7, total_services=0.0005
    )
    before_dir = tmp_path / "before"
    after_dir = tmp_path / "after"
    land_raw_csv(
        frame(spark, [make_claim(), outlier_claim]).coalesce(1), str(before_dir)
    )
    land_raw_csv(frame(spark, [outlier_claim]), str(after_dir))

    def run_and_get_row(*args) -> dict:
        (row,) = records(command(*args, "--json"))
        return row

    assert (
        run_and_get_row(
            "transform", before_dir, tmp_path / "processed", tmp_path / "curated"
        )["row_count"]
        == 2
    )
    assert run_and_get_row("inspect-csv", before_dir, "--report", "headers")[
        "is_complete"
    ]
    assert run_and_get_row("compare", before_dir, after_dir)["change_kind"] == "removed"
    assert run_and_get_row("bridge", before_dir, after_dir)["lost_payment"] == 800
    assert run_and_get_row("reload", before_dir, database)["is_loaded"]
    assert not run_and_get_row("reload", after_dir, database)["is_loaded"]
    assert (
        run_and_get_row("reload", after_dir, database, "--max-lost-share", 0.5)[
            "fact_rows"
        ]
        == 1
    )


def test_compacts_table_after_upsert(command, tiny_dir, tmp_path):
    command("run", "upsert_fact_claims", tiny_dir, "--output", tmp_path)
    assert (
        records(command("compact", tmp_path / "revised_facts", "--json"))[0][
            "row_count"
        ]
        > 0
    )


def test_lists_runs_and_saves_builtin_queries(spark, command, tiny_dir, tmp_path):
    assert "top_states" in command("list")
    command("run", "top_states", tiny_dir, "--save", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_save_and_output_options_preserve_existing_files(
    spark, command, tiny_dir, tmp_path
):
    (tmp_path / "precious").touch()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        command("run", "top_states", tiny_dir, "--save", tmp_path)
    command("run", "rejected_claims", tiny_dir, "--output", tmp_path)
    assert len(spark.read.parquet(str(tmp_path / "rejected_claims")).columns) == 29
    assert (tmp_path / "precious").exists()


@pytest.mark.parametrize(
    "words", [["no_such_query", "data"], ["top_states", "data", "--output=x"]]
)
def test_invalid_arguments_fail_fast(command, words):
    with pytest.raises(SystemExit):
        command("run", *words)
