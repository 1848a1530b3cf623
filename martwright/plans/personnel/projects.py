"""Build the projects table from a change log of transactions with savepoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martwright.folders import materialized
from martwright.operators.joins import lookup_join
from martwright.operators.transactions import (
    get_commit_points,
    filter_committed_statements,
    replay_changes,
    drop_rolled_back_changes,
)
from martwright.plans.personnel.change_log import PROJECT_COLUMNS
from martwright.session import run_concurrently
from martwright.sources.incremental import (
    DELETED,
    SOURCE,
    AppendTable,
    IncrementalJob,
    KeyedTable,
)
from martwright.sources.warehouse import Warehouse

_PROJECT_DDL = """
    project_id bigint, project_name string, employees_id array<bigint>, amount decimal(12,2)"""
COMMITTED_SCHEMA = (
    f"seq bigint, txn_id bigint, commit_seq bigint, op string, {_PROJECT_DDL}"
)
PENDING_SCHEMA = (
    f"seq bigint, txn_id bigint, op string, savepoint_name string, {_PROJECT_DDL}"
)


def rebuild_projects(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Overwrite the projects table by replaying all committed changes in the log."""
    with materialized(
        filter_committed_statements(log, get_commit_points(log))
    ) as committed:
        rows = replay_changes(drop_rolled_back_changes(committed), ["project_id"])
        projects = rows.select(*PROJECT_COLUMNS, "txn_id", col("seq").alias("last_seq"))
        return warehouse.replace("projects", projects)


class CommittedChanges(IncrementalJob):
    """Appends a transaction's changes to `released` in the batch that commits it.

    Rolled-back changes are dropped. Uncommitted statements are buffered in the `waiting` table
    rather than in task memory, so transactions can be any size. `ended` tracks committed
    transactions, whose later statements are ignored.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.journal = f"{location}/journal"
        self.released = AppendTable(spark, f"{location}/released", COMMITTED_SCHEMA)
        self.waiting = KeyedTable(
            spark, f"{location}/waiting", PENDING_SCHEMA, ["txn_id", "seq"]
        )
        self.ended = KeyedTable(spark, f"{location}/ended", "txn_id bigint", ["txn_id"])
        self.tables = [self.released, self.waiting, self.ended]

    def apply(self, statements: DataFrame, batch_id: int) -> None:
        with materialized(self._live_steps(statements, batch_id)) as active:
            seq = col("seq")
            commit_seq = col("commit_seq")
            was_buffered = col("waited")
            committed = active.filter(seq < commit_seq)
            buffer_changes = active.filter(
                was_buffered | commit_seq.isNull()
            ).withColumn(DELETED, was_buffered)
            run_concurrently(
                self.spark,
                lambda: self.released.append(
                    drop_rolled_back_changes(committed), batch_id
                ),
                lambda: self.waiting.merge(buffer_changes, batch_id),
                lambda: self.ended.merge(active.filter(seq == commit_seq), batch_id),
            )

    def _live_steps(self, statements: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's statements for open transactions, plus buffered ones it commits."""
        txn_key = ["txn_id"]
        first_commit = F.min(when(col("op") == "commit", col("seq")))
        batch_txns = statements.groupBy(*txn_key).agg(first_commit.alias("commit_seq"))
        already_committed = self.ended.touched_by(statements, txn_key, batch_id)
        open_txns = batch_txns.join(already_committed, txn_key, "left_anti")
        incoming = lookup_join(statements, open_txns, txn_key, "inner").withColumn(
            "waited", lit(False)
        )
        commits = statements.filter(col("op") == "commit")
        buffered = lookup_join(
            self.waiting.touched_by(commits, txn_key, batch_id),
            batch_txns,
            txn_key,
            "inner",
        )
        return incoming.drop(SOURCE).unionByName(
            buffered.withColumn("waited", lit(True))
        )
