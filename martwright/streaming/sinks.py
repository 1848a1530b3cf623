"""Streaming sinks with exactly-once semantics across restarts.

Each starts a query that processes the available data and stops, or keeps running if given a trigger
`interval` such as "1 minute". No watermark is used, so late rows are never dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.folders import materialized
from martwright.session import defaults_applied
from martwright.sources.incremental import IncrementalJob, KeyedTable

STREAM_SOURCE = "stream"

# State never expires, so store it on disk instead of on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_batches(
    stream_df: DataFrame,
    job: IncrementalJob,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the job's tables, which hold all of its state."""
    writer = stream_df.writeStream.foreachBatch(partial(job.receive, STREAM_SOURCE))
    return _start_query(writer, checkpoint, interval)


def upsert_aggregate(
    aggregate_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark's state advances only if the batch is fully computed, even for a replayed batch.
        with materialized(batch_df) as updates_df:
            table.merge(updates_df, batch_id)

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    # A query copies the session config at startup, so the settings can be restored afterwards.
    with defaults_applied(aggregate_df.sparkSession, _ROCKSDB_STATE_CONF):
        return _start_query(writer, checkpoint, interval)


def append_partitioned(
    stream_df: DataFrame,
    folder: str,
    partition_by: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the stream to a Parquet folder partitioned by the given column."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", folder)
        .partitionBy(partition_by)
    )
    return _start_query(writer, checkpoint, interval)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
