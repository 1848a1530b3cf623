"""Utilities for managing folders and intermediate results on the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_FOLDER = f"martwright-{uuid.uuid4().hex}"


class ManagedFolder:
    """A uniquely named folder owned by the current run. Only that run may delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{prefix}_{uuid.uuid4().hex}"

    def hand_over(self, subfolder: str, destination: str) -> None:
        """Publish a completed subfolder by renaming it, so readers do not see partial output."""
        fs, source_path = _resolve_hadoop_path(self._spark, f"{self.path}/{subfolder}")
        _, target_path = _resolve_hadoop_path(self._spark, destination)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {subfolder} to {destination}.")

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to the temp folder in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new folder on shared storage that is deleted when the application exits."""
    run_folder = _qualify_path(spark, f"{get_shared_folder(spark)}/{_RUN_FOLDER}")
    fs, path = _resolve_hadoop_path(spark, run_folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return ManagedFolder(spark, run_folder, prefix)


def resolve_job_folder(spark: SparkSession, location: str | None) -> str:
    """Return the folder for a job's tables: `location`, or a scratch folder if none is given."""
    return (
        _qualify_path(spark, location)
        if location
        else create_scratch_folder(spark, "job").path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage as Parquet and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives downstream steps column pruning
    and size statistics for query planning.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows").path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit. Useful for long-running streams."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


def iterate_until_converged(
    state_df: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Apply `step` until it returns None, and return the final state.

    Each iteration materializes the new state and deletes the previous state's files.
    """
    previous_folder = None
    while (next_df := step(state_df)) is not None:
        folder = create_scratch_folder(state_df.sparkSession, "step")
        state_df = _write_and_read(next_df, folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return state_df


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def list_folder(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Return the names in `parent` that start with `prefix`."""
    fs, pattern = _resolve_hadoop_path(spark, escape_glob(f"{parent}/{prefix}") + "*")
    return [status.getPath().getName() for status in fs.globStatus(pattern) or []]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains Spark's `_SUCCESS` marker."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker_path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file via a temp file and rename, to hide partial writes. Fail if it exists."""
    parent, _, name = location.rpartition("/")
    fs, target_path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(spark, f"{parent}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"Could not create {location}.")


def read_file(spark: SparkSession, location: str) -> bytes:
    """Return the content of a small file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _qualify_path(spark: SparkSession, location: str) -> str:
    """Fully qualify a path, since the catalog and writers resolve relative paths differently."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path, which work with any storage that Spark supports."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
