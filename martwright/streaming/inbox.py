"""Read an inbox folder as a streaming source and replay stored tables through it."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    percentile_approx,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martwright.folders import ManagedFolder, list_folder, materialized
from martwright.operators.comparison import diff_tables
from martwright.operators.joins import lookup_join

_DELIVERY_PREFIX = "delivery_"
_ORIGIN_FILE_COLUMN = "origin_file"


def read_inbox(spark: SparkSession, inbox: str, schema: StructType | str) -> DataFrame:
    """Stream the Parquet folders named `delivery_*` that producers move into `inbox`.

    Order-sensitive jobs require deliveries to be published atomically and in sequence.
    """
    return spark.readStream.schema(schema).parquet(f"{inbox}/{_DELIVERY_PREFIX}*")


def replay_table(
    df: DataFrame,
    order_col: Column,
    inbox: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int,
) -> None:
    """Replay a stored table as a stream in roughly equal deliveries, ordered by an integer column.

    `start_query` is called with the inbox stream after each delivery and resumes from its
    checkpoint, like a scheduled job. A rerun sends every row missing from the inbox, regardless of
    its `order_col` value, including new duplicates of rows already delivered.
    """
    spark = df.sparkSession
    stream_df = read_inbox(spark, inbox, df.schema)
    delivery_ids = count(
        max(_list_folder_offsets(spark, inbox, _DELIVERY_PREFIX), default=0) + 1
    )

    def deliver_rows(pending_df: DataFrame) -> None:
        fractions = [(n + 1) / deliveries for n in range(deliveries)]
        quantiles, max_value = pending_df.agg(
            percentile_approx(order_col, fractions), F.max(order_col)
        ).first()
        if max_value is None:
            return
        bounds = sorted({*quantiles, max_value})
        bucket = coalesce(
            *(when(order_col <= end, end) for end in bounds[:-1]), lit(max_value)
        )
        staging = ManagedFolder(spark, inbox, "outgoing")
        try:
            for end in bounds:
                # A single partitioned write would make each task buffer and sort all its input.
                pending_df.filter(bucket == end).write.parquet(
                    f"{staging.path}/until_{end}"
                )
                staging.hand_over(
                    f"until_{end}", f"{inbox}/{_DELIVERY_PREFIX}{next(delivery_ids)}"
                )
                start_query(stream_df).awaitTermination()
        finally:
            staging.remove()

    metadata = df.metadataColumn("_metadata")
    file_version = struct(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    source_df = df.withColumn(
        _ORIGIN_FILE_COLUMN, to_json(file_version, {"timeZone": "UTC"})
    )
    if not _list_folder_offsets(spark, inbox, _DELIVERY_PREFIX):
        deliver_rows(source_df)
        return
    start_query(stream_df).awaitTermination()
    delivered_df = spark.read.schema(source_df.schema).parquet(
        f"{inbox}/{_DELIVERY_PREFIX}*"
    )
    with materialized(_get_undelivered_rows(source_df, delivered_df)) as pending_df:
        deliver_rows(pending_df)


def _get_undelivered_rows(source_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return the source rows minus the delivered rows, preserving duplicates like EXCEPT ALL.

    Source files that are unchanged and fully delivered are skipped, so their rows are not shuffled.
    The remaining rows are compared by value, so source files can be rewritten or compacted.
    """
    file_counts = (
        df.groupBy(_ORIGIN_FILE_COLUMN).count() for df in (delivered_df, source_df)
    )
    mismatched_files_df = diff_tables(*file_counts).select(_ORIGIN_FILE_COLUMN)
    signed_df = source_df.withColumn("copies", lit(1)).union(
        delivered_df.withColumn("copies", lit(-1))
    )
    current_file = F.max(when(col("copies") > 0, col(_ORIGIN_FILE_COLUMN))).alias(
        _ORIGIN_FILE_COLUMN
    )
    return (
        lookup_join(
            signed_df,
            mismatched_files_df,
            [_ORIGIN_FILE_COLUMN],
            "left_semi",
            match_nulls=True,
        )
        .groupBy(*source_df.drop(_ORIGIN_FILE_COLUMN).columns)
        .agg(current_file, F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .select(*source_df.columns, explode(sequence(lit(1), "copies")).alias("copy"))
        .drop("copy")
    )


def _list_folder_offsets(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(
        int(name.removeprefix(prefix)) for name in list_folder(spark, folder, prefix)
    )
