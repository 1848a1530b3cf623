"""Incremental tables written in numbered batches, so an interrupted job can safely be rerun.

Each batch is a plain Parquet write to its own folder, and is committed only once Spark has marked
it complete. Batch writes are idempotent, and a job reads its tables as they were *before* the
current batch. A retry therefore computes the same rows and writes only what is missing. Writes
are not atomic across tables: between a failure and the retry, one table may be a batch ahead of
another. Each table supports one writer at a time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import inf
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, lit
from pyspark.sql.types import StructType

from martwright.folders import ManagedFolder, list_folder, is_complete, write_file
from martwright.operators.changes import conform
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import last_per_key
from martwright.sources.tables import create_literal_df

DELETED = "is_deleted"
SOURCE = "source"
MAIN_LOG = "log"

_BATCH = "batch_id"
_MAX_BROADCAST_KEYS = 1_000_000


class AppendTable:
    """An append-only table, such as a history or quarantine table."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self._written: dict[int, ManagedFolder] = {}

    def batches(self, after: float = -inf, before: float = inf) -> dict[int, str]:
        """Return the folder of each committed batch between two IDs (exclusive), oldest first."""
        return dict(sorted(self.newest_first(after, before)))

    def last_batch(self) -> float:
        """Return the ID of the latest committed batch, or `-inf` if there is none."""
        return next(self.newest_first(), [-inf])[0]

    def newest_first(
        self, after: float = -inf, before: float = inf
    ) -> Iterator[tuple[int, str]]:
        """Yield committed batch IDs and folders, newest first, checking each commit lazily."""
        names = list_folder(self.spark, self.location, "batch_")
        for batch_id, name in sorted(
            ((int(n.split("_")[1]), n) for n in names), reverse=True
        ):
            folder = f"{self.location}/{name}"
            if after < batch_id < before and is_complete(self.spark, folder):
                yield batch_id, folder

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the table's columns from `df` as a batch, unless it is already committed."""
        attempts = list_folder(self.spark, self.location, f"batch_{batch_id}_")
        if any(is_complete(self.spark, f"{self.location}/{name}") for name in attempts):
            return
        schema = StructType.fromDDL(self.schema)
        writer = conform(df.select(*schema.names), schema).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        self._written[batch_id] = ManagedFolder(
            self.spark, self.location, f"batch_{batch_id}"
        )
        writer.parquet(self._written[batch_id].path)

    def free(self, before: int) -> None:
        """Delete batches this instance wrote with IDs below `before`. Earlier runs are retained."""
        for batch_id in [
            written_id for written_id in self._written if written_id < before
        ]:
            self._written.pop(batch_id).remove()

    def read(self, after: float = -inf, before: float = inf) -> DataFrame:
        """Read all committed batches, or those between two IDs (exclusive)."""
        return self.read_folders(self.batches(after, before).values())

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given batch folders, as returned by `batches`."""
        paths = list(folders)
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    A merge writes only the changed rows, so its cost scales with batch size, not table size. Every
    `snapshot_every` batches, changes are compacted into a full snapshot without superseded rows,
    sorted by key to enable data skipping. A long-running job deletes the files that it wrote
    before its third most recent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 10,
    ) -> None:
        storage_schema = f"{schema}, {DELETED} boolean, {_BATCH} bigint"
        self.key = list(key)
        self._snapshot_every = snapshot_every
        self._changes = AppendTable(spark, f"{location}/changes", storage_schema)
        self._snapshots = AppendTable(spark, f"{location}/snapshots", storage_schema)

    def batches(self) -> dict[int, str]:
        """Return the folder of each merged batch, ordered by batch ID."""
        return self._changes.batches()

    def last_batch(self) -> float:
        """Return the ID of the latest merged batch, or `-inf` if there is none."""
        return self._changes.last_batch()

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch with at most one row per key: delete if `is_deleted`, otherwise upsert."""
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        self._changes.append(df.withColumn(_BATCH, lit(batch_id)), batch_id)
        folders = self._folders(before=batch_id + 1)
        if len(folders) > self._snapshot_every:
            self._snapshots.append(self._fold(folders).orderBy(*self.key), batch_id)
            if old_snapshot_ids := list(self._snapshots.batches())[:-2]:
                self._snapshots.free(old_snapshot_ids[-1])
                self._changes.free(old_snapshot_ids[-1])

    def read(self, before: float = inf) -> DataFrame:
        """Read the table's current state, or its state just before a recent batch."""
        return self._fold(self._folders(before)).drop(DELETED, _BATCH)

    def touched_by(
        self, batch_df: DataFrame, id_cols: Sequence[str], before: float
    ) -> DataFrame:
        """Return the rows that match `batch_df` on any of the integer key columns in `id_cols`.

        The table is scanned once, within the batch's ID range, and only matching rows are
        deduplicated. Nothing else is shuffled unless the batch is too large to broadcast its IDs.
        """
        if not set(id_cols) <= set(self.key):
            raise ValueError(f"Rows can be looked up only by {', '.join(self.key)}.")
        folders = self._folders(before)
        df = self._changes.read_folders(folders)
        if not folders:
            return df.drop(DELETED, _BATCH)
        range_exprs = [array(F.min(name), F.max(name)) for name in id_cols]
        row_count, *ranges = batch_df.select(count("*"), *range_exprs).first()
        in_range = is_match = lit(False)
        for name, (min_id, max_id) in zip(id_cols, ranges, strict=True):
            keys_df = batch_df.select(
                name, lit(True).alias(f"_batch_{name}")
            ).distinct()
            lookup_df = (
                broadcast(keys_df) if row_count <= _MAX_BROADCAST_KEYS else keys_df
            )
            df = lookup_join(df, lookup_df, [name])
            in_range |= col(name).between(min_id, max_id)
            is_match |= col(f"_batch_{name}").isNotNull()
        versions_df = df.filter(in_range & is_match).drop(
            *(f"_batch_{name}" for name in id_cols)
        )
        latest_df = last_per_key(versions_df, self.key, [_BATCH])
        return latest_df.filter(~col(DELETED)).drop(DELETED, _BATCH)

    def _folders(self, before: float) -> list[str]:
        """Return the folders of the latest snapshot, if any, and later changes, oldest first."""
        snapshot_id, snapshot = next(
            self._snapshots.newest_first(before=before), (-inf, None)
        )
        changes = list(self._changes.batches(snapshot_id, before).values())
        return [snapshot, *changes] if snapshot else changes

    def _fold(self, folders: Sequence[str]) -> DataFrame:
        df = self._changes.read_folders(folders[:1])
        if folders[1:]:
            changes_df = self._changes.read_folders(folders[1:])
            unchanged_df = df.join(changes_df, self.key, "left_anti").select(
                *df.columns
            )
            df = unchanged_df.unionByName(last_per_key(changes_df, self.key, [_BATCH]))
        return df.filter(~col(DELETED))


class IncrementalJob(ABC):
    """A job that applies batches of changes to its `tables` sequentially.

    Logs, streams and direct edits may all feed one job. Each is a `source` with its own offsets,
    and the `journal` folder records the source and offset of every batch ID.
    """

    spark: SparkSession
    journal: str
    tables: Sequence[AppendTable | KeyedTable]

    @abstractmethod
    def apply(self, statements: DataFrame, batch_id: int) -> None:
        """Idempotently write one batch, which includes a `source` column, to all tables."""

    def catch_up(self, log: DataFrame, source: str = MAIN_LOG) -> None:
        """Apply the statements appended to `log` since the last call, using `seq` as the offset.

        A batch left partially written by an earlier run is completed first, with the same offset
        range, even if the log has grown since.
        """
        started, num_committed = self._begun()
        end_offsets = [offset for name, offset in started if name == source]
        last_offset = max(
            (end for name, end in started[:num_committed] if name == source),
            default=None,
        )
        for end in sorted({*end_offsets, log.agg(F.max("seq")).first()[0]} - {None}):
            if last_offset is None or end > last_offset:
                pending = (
                    log if last_offset is None else log.filter(col("seq") > last_offset)
                )
                self.receive(source, pending.filter(col("seq") <= end), end)
                last_offset = end

    def receive(self, source: str, statements: DataFrame, offset: int) -> None:
        """Apply the statements that advance `source` to `offset`, unless already applied."""
        write_batch = partial(self.apply, statements.withColumn(SOURCE, lit(source)))
        self.write_once(source, offset, write_batch)

    def write_once(
        self, source: str, offset: int, write_batch: Callable[[int], None]
    ) -> None:
        """Call `write_batch` to write to all tables, unless this source offset is committed."""
        started, num_committed = self._begun()
        entry = (source, offset)
        if entry in started[:num_committed]:
            return
        if started[num_committed:] not in ([], [entry]):
            raise ValueError(
                f"A batch of {started[-1][0]!r} is half written. Run it again first."
            )
        if entry not in started:
            entry_seq = len(list_folder(self.spark, self.journal, "batch_"))
            name = f"batch_{entry_seq:012d}_{num_committed}_{offset}_{quote(source, safe='')}"
            write_file(self.spark, f"{self.journal}/{name}", b"")
        write_batch(num_committed)

    def _begun(self) -> tuple[list[tuple[str, int]], int]:
        """Return each started batch's source and offset, and the number committed to all tables.

        A batch counts as started once any table has it. If a batch was journaled but written to no
        table, for example after a strict-mode rejection, its ID is reused.
        """
        entries = {}
        for name in sorted(list_folder(self.spark, self.journal, "batch_")):
            _, _, batch_id, offset, source = name.split("_", 4)
            entries[int(batch_id)] = (unquote(source), int(offset))
        batch_counts = [max(table.last_batch() + 1, 0) for table in self.tables]
        if max(batch_counts) > len(entries):
            raise ValueError(
                f"The tables hold batches that {self.journal} does not list."
            )
        return [entries[batch_id] for batch_id in range(max(batch_counts))], min(
            batch_counts
        )
