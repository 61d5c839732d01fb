"""Tests for metadata files and shared scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from claimforge import storage


def session(master: str, conf: dict[str, str]) -> Mock:
    """Return a mock SparkSession with no active checkpoint directory."""
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.get_shared_dir(cluster_session) == "hdfs:///shared"


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(storage.get_shared_dir(session("local[2]", {}))).parent == tmp_path
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(session("yarn", {}))


def test_metadata_file_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "notes" / "7")
    assert storage.read_metadata_file(spark, path) is None
    storage.write_note(spark, path, {"name": "Muñoz"})
    with pytest.raises(FileExistsError):
        storage.write_note(spark, path, "other")
    assert storage.read_metadata_file(spark, path) == {"name": "Muñoz"}


def test_max_numeric_name_ignores_non_numeric_names(spark, tmp_path):
    assert storage.max_numeric_name(spark, str(tmp_path / "absent")) == 0
    for name in ("9", "10", "11.draft"):
        (tmp_path / name).touch()
    assert storage.max_numeric_name(spark, str(tmp_path)) == 10


def test_working_folder_is_retained_only_on_failure(spark, tmp_path):
    (tmp_path / "other").touch()
    with storage.working_folder(spark, str(tmp_path)) as success_dir:
        Path(success_dir, "rows").touch()
    with pytest.raises(ZeroDivisionError), storage.working_folder(
        spark, str(tmp_path)
    ) as failure_dir:
        raise ZeroDivisionError
    assert set(tmp_path.iterdir()) == {tmp_path / "other", Path(failure_dir)}
