"""Retry-safe I/O for folders of binary files that tasks read and write directly.

A task writes each file to a hidden temporary path, then renames it to an attempt-specific name once
complete. The file metadata is saved as the folder's manifest through Spark's commit protocol, so
readers see one successful attempt per task, and nothing until all tasks have finished.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from martwright.folders import list_folder, is_complete
from martwright.llm.tasks import ship_package

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_MANIFEST = "manifest"


def write_folder(
    df: DataFrame, folder: str, write_partition: BatchMapper, manifest_schema: str
) -> None:
    """Write each partition of `df` with `write_partition` and save the manifest rows it yields."""
    if list_folder(df.sparkSession, folder, ""):
        raise ValueError(f"{folder} is not empty.")
    ship_package(df.sparkSession)
    df.mapInArrow(write_partition, manifest_schema).write.parquet(
        f"{folder}/{_MANIFEST}"
    )


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest of a fully written folder, with one row per file."""
    if not is_complete(spark, f"{folder}/{_MANIFEST}"):
        raise ValueError(f"{folder} has no complete manifest.")
    return spark.read.schema(schema).parquet(f"{folder}/{_MANIFEST}")


def read_files(
    manifest: DataFrame, read_partition: BatchMapper, schema: str
) -> DataFrame:
    """Apply `read_partition` to the manifest rows, with one task per `file`."""
    ship_package(manifest.sparkSession)
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, schema
    )


def part_file_name(file_index: int, suffix: str) -> str:
    """Return an attempt-specific file name that sorts by partition id, then by file index."""
    context = TaskContext.get()
    return f"{context.partitionId():08d}-{file_index:06d}-{context.taskAttemptId()}{suffix}"


@contextmanager
def created(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `location` only if the block succeeds."""
    file_system, path = _resolve_arrow_path(location)
    parent, _, name = path.rpartition("/")
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_input_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_arrow_path(location)
    return file_system.open_input_file(path)


def _resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop path, which is not URL-encoded, to an Arrow file system and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
