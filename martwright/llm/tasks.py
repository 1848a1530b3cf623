"""Helpers for running this package's code on executors and staging large intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import arrow_udf

import martwright
from martwright.folders import (
    materialize,
    materialized,
    create_scratch_folder,
    write_file,
)
from martwright.llm.arrays import run_start_mask
from martwright.session import defaults_applied

SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# In total, a task's concurrent writers buffer as much as one default-sized Parquet row group.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_ROW_GROUP_BYTES = 4 << 20
_ARCHIVE_NAME = "martwright-tasks.zip"


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that it only needs to be installed on the driver."""
    sc = spark.sparkContext
    package_dir = Path(martwright.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{create_scratch_folder(spark, 'code').path}/{_ARCHIVE_NAME}"
    write_file(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)


def bounded_slices(values: pa.Array) -> list[slice]:
    """Split a batch of strings into slices of about `SLICE_BYTES`, keeping each string intact."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // SLICE_BYTES))
    return [
        slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(values)])
    ]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which takes a text column and any extra columns as arrays.

    Batches are passed in slices of bounded byte size, so memory usage depends on the longest text
    rather than on Spark's batch size.
    """
    ship_package(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = bounded_slices(columns[0]) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_slices, return_type)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and clean up the shuffle files used to compute them."""
    with defaults_applied(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but as a context manager that also deletes the staged data on exit."""
    with ExitStack() as stack:
        with defaults_applied(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            staged_df = stack.enter_context(materialized(rows))
        yield staged_df


def stage_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `stage`, but bucket by `key` so later joins and aggregations on it need no shuffle."""
    return _save_buckets(
        rows, rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    )


def stage_bucketed_without_shuffle(
    rows: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Like `stage_bucketed`, but without a shuffle, for rows already clustered by `key`.

    Each task writes one file per bucket it has rows for, so poor clustering produces small files.
    """
    writer = rows.write.bucketBy(num_buckets, key).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    with defaults_applied(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
        return _save_buckets(rows, writer)


def _save_buckets(rows: DataFrame, writer: DataFrameWriter) -> DataFrame:
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "buckets").path
    table_name = folder.rpartition("/")[2]
    with defaults_applied(spark, _SHUFFLE_CLEANUP_CONF):
        writer.saveAsTable(table_name, "parquet", path=folder)
    # Bucketing requires a catalog table. The files and DataFrame stay valid after it is dropped.
    staged_df = spark.table(table_name).select(*rows.columns)
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df
