"""End-to-end refresh tests for overwrite, retry and resume, using reduced-size ensembles."""

from dataclasses import replace
from unittest.mock import DEFAULT, Mock, patch

import pytest

from claimforge.ml.leaderboard import audit_refreshes
from claimforge.operators.star import build_star_schema
from claimforge.plans import steps
from claimforge.plans.refresh import Refresh
from claimforge.schema import STAR_TABLES
from claimforge.sources.paged import IncompleteSourceError
from claimforge.sources.zone import ProcessedZone
from tests.datasets import make_claim, frame, make_priced_claims, make_response
from tests.support import (
    SMALL_MODELS,
    SimulatedCrash,
    assert_same_rows,
    collect_tuples,
    inject_crash,
)


def page_log(spark, rows):
    return frame(
        spark, [make_response(1, rows), make_response(2, [], offset=10)], "api_pages"
    )


@pytest.fixture
def refresh(spark, tmp_path, database):
    rows = [
        *make_priced_claims(40, lambda a, b, c: c / 2),
        make_claim(total_services=0),
        make_claim(state="ZZ"),
    ]
    linear_models = {"linear_regression": SMALL_MODELS["linear_regression"]}
    source = page_log(spark, rows)
    return Refresh(
        spark,
        source,
        str(tmp_path),
        database,
        retry_delay_seconds=0,
        models=linear_models,
    )


def assert_refresh_complete(counts, model_runs: int = 1) -> None:
    counts = dict(collect_tuples(counts))
    assert counts.pop("train_examples") + counts.pop("test_examples") == 41
    assert counts == {
        "raw_records": 42,
        "clean_claims": 41,
        "fact_claims": 41,
        "dim_provider": 40,
        "dim_procedure": 1,
        "model_runs": model_runs,
    }


def test_new_refresh_overwrites_data_and_appends_runs(spark, refresh, tmp_path):
    assert_refresh_complete(refresh.run())
    replace(
        refresh, source=page_log(spark, make_priced_claims(20, lambda a, b, c: c))
    ).run()

    wide_df = spark.read.parquet(str(tmp_path / "curated" / steps.WIDE_TABLE))
    assert wide_df.count() == 20
    assert_same_rows(ProcessedZone(spark, str(tmp_path / "processed")).read(), wide_df)
    assert not list(tmp_path.rglob("state=ZZ"))
    for actual, expected in zip(refresh.warehouse.star(), build_star_schema(wide_df)):
        assert_same_rows(actual, expected)
    assert_same_rows(refresh.run_store.runs().select("refresh_id"), [(1,), (2,)])


def test_retries_step_after_first_failure(refresh):
    with patch.object(
        steps, "load", wraps=steps.load, side_effect=[SimulatedCrash, DEFAULT]
    ) as mock_load:
        assert_refresh_complete(refresh.run())
    assert mock_load.call_count == 2


def test_second_failure_aborts_pipeline_and_restart_resumes_at_failed_step(refresh):
    with inject_crash(steps, "transform") as mock_transform, pytest.raises(
        SimulatedCrash
    ):
        refresh.run()
    assert mock_transform.call_count == 2
    assert not refresh.warehouse.has_table("fact_claims")

    with inject_crash(steps, "ingest"):
        assert_refresh_complete(refresh.run())


def test_start_over_discards_refresh_with_unusable_data(spark, refresh):
    with pytest.raises(ValueError, match="no training examples"):
        replace(refresh, source=page_log(spark, [make_claim(total_services=0)])).run()
    with inject_crash(steps, "ingest"), pytest.raises(SimulatedCrash):
        refresh.run(start_over=True)
    assert_refresh_complete(refresh.run())


def test_resuming_training_with_new_catalog_does_not_duplicate_models(spark, refresh):
    failing_models = {
        **SMALL_MODELS,
        "gradient_boosting": Mock(side_effect=SimulatedCrash),
    }
    with pytest.raises(SimulatedCrash):
        replace(refresh, models=failing_models).run()
    assert refresh.run_store.runs().where("run_status = 'FINISHED'").count() == 2
    for name in STAR_TABLES:
        spark.sql(f"DROP TABLE {refresh.database}.{name}")

    assert_refresh_complete(replace(refresh, models=SMALL_MODELS).run(), model_runs=3)
    runs = refresh.run_store.runs()
    assert_same_rows(
        runs.where("run_status = 'FINISHED'").select("run_name"), zip(SMALL_MODELS)
    )
    audit = audit_refreshes(runs, refresh.run_store.metrics()).first()
    assert (audit.unfinished_runs, audit.is_complete) == (2, True)


@pytest.mark.parametrize(
    ("responses", "require_complete"),
    [
        ([make_response(1, None, status=None)], False),
        ([make_response(1, [make_claim()])], True),
    ],
    ids=["all requests failed", "the end is missing"],
)
def test_incomplete_source_aborts_refresh_before_overwriting_data(
    spark, refresh, tmp_path, responses, require_complete
):
    refresh.run()
    files_before = set(tmp_path.rglob("part-*"))
    incomplete_log = frame(spark, responses, "api_pages")
    with pytest.raises(IncompleteSourceError):
        replace(refresh, source=incomplete_log, require_complete=require_complete).run()
    assert set(tmp_path.rglob("part-*")) == files_before
