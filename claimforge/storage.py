"""Utilities for directories, metadata files and shared scratch space on any Hadoop file system.

Scratch data is stored under ``spark.checkpoint.dir`` so that it survives executor loss.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def max_numeric_name(spark: SparkSession, folder: str) -> int:
    """Return the largest numeric entry name in a directory, or 0 if there is none."""
    return max(
        (int(name) for name in list_directory(spark, folder) if name.isdecimal()),
        default=0,
    )


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_metadata_file(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file written by `write_note`, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    Only a local session may fall back to a local temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="claimforge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(
        spark, f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_output_dir(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path for dataset `name` under `output`, defaulting to a new scratch directory."""
    return f"{output or create_scratch_dir(spark, 'output')}/{name}"


@contextmanager
def working_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new working directory, in shared storage by default, and delete it on success.

    On failure the directory is kept so that a later run can recover from its contents.
    """
    work_dir = f"{parent or get_shared_dir(spark)}/work-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, work_dir)
    fs.mkdirs(hadoop_path)
    yield work_dir
    fs.delete(hadoop_path, True)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint to shared storage, truncating the lineage to minimize per-pass setup cost."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    `compression` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_dir(spark, 'table')}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
