"""Replay a transaction log, keeping the changes that were committed and not rolled back.

A log has the columns `seq` (a unique sequence number), `txn_id`, `op` and `savepoint_name`,
followed by the data columns. `op` is `insert`, `update` or `delete` for a change, or `savepoint`,
`rollback_to` or `commit`. A transaction ends at its first commit and has no effect if uncommitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from martwright.folders import materialize
from martwright.operators.joins import lookup_join
from martwright.operators.measures import PrecedingMax, PrecedingMin
from martwright.operators.ordering import desc
from martwright.operators.ranking import last_per_key
from martwright.operators.windows import WindowDefinition, with_windows

CHANGE_OPS = ("insert", "update", "delete")
CONTROL_OPS = ("savepoint", "rollback_to", "commit")

_START_OF_LOG = -(2**63)


def get_commit_points(log: DataFrame) -> DataFrame:
    """Return each committed transaction's `txn_id` and the `commit_seq` at which it ends."""
    commits = log.filter((col("op") == "commit") & col("txn_id").isNotNull())
    return commits.groupBy("txn_id").agg(F.min("seq").alias("commit_seq"))


def filter_committed_statements(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep the statements that precede their transaction's commit, and add its `commit_seq`."""
    return lookup_join(log, commits, ["txn_id"], "inner").filter(
        col("seq") < col("commit_seq")
    )


def drop_rolled_back_changes(statements: DataFrame) -> DataFrame:
    """Return the changes that were not rolled back.

    `statements` should be the materialized output of `filter_committed_statements`.

    A change is rolled back if a later rollback in its transaction targets a point before it. This
    is computed as a running minimum in reverse log order, which avoids joining changes to rollbacks
    and scales even if one transaction spans the whole log.
    """
    changes = statements.filter(col("op").isin(*CHANGE_OPS)).drop("savepoint_name")
    events = changes.unionByName(
        _resolve_rollbacks(statements), allowMissingColumns=True
    )
    reverse_window = WindowDefinition(
        ["txn_id"], [desc("seq")], _undone_from=PrecedingMin("_returns_to")
    )
    not_rolled_back = coalesce(col("seq") < col("_undone_from"), lit(True))
    windowed = with_windows(events, reverse_window)
    return windowed.filter(col("op").isNotNull() & not_rolled_back).select(
        *changes.columns
    )


def replay_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply committed changes, each a full row image, to an empty table in commit order."""
    return last_per_key(changes, keys, ["commit_seq", "seq"]).filter(
        col("op") != "delete"
    )


def summarize_transactions(log: DataFrame, txn_ids: DataFrame) -> DataFrame:
    """Return each transaction's status and its counts of `sent` and `applied` changes.

    `status` is `committed`, `open`, or `spoiled` (aborted by a rollback to an undefined savepoint).
    `txn_ids` lists additional transactions, which are `open` if they have no statements in the log.
    """
    statements = materialize(filter_committed_statements(log, get_commit_points(log)))
    invalid_rollbacks = _resolve_rollbacks(statements).filter(
        col("_returns_to") == _START_OF_LOG
    )
    events = (
        log.select("txn_id", "op")
        .union(txn_ids.select("txn_id", lit("begin")))
        .union(drop_rolled_back_changes(statements).select("txn_id", lit("applied")))
        .union(invalid_rollbacks.select("txn_id", lit("spoiled")))
    )

    def count_ops(*ops: str) -> Column:
        return count_if(col("op").isin(*ops))

    status = when(count_ops("spoiled") > 0, "spoiled").when(
        count_ops("commit") > 0, "committed"
    )
    return events.groupBy("txn_id").agg(
        status.otherwise("open").alias("status"),
        count_ops(*CHANGE_OPS).alias("sent"),
        count_ops("applied").alias("applied"),
    )


def _resolve_rollbacks(statements: DataFrame) -> DataFrame:
    """Resolve each rollback to the `seq` of the latest preceding savepoint with the same name.

    A rollback with no matching savepoint aborts its transaction, so it is treated as a rollback
    from the commit to the start of the log.
    """
    op = col("op")
    seq = col("seq")
    target = col("_target")
    is_named_savepoint = (op == "savepoint") & col("savepoint_name").isNotNull()
    control_statements = statements.filter(is_named_savepoint | (op == "rollback_to"))
    resolved = with_windows(
        control_statements.withColumn("_savepoint", when(op == "savepoint", seq)),
        WindowDefinition(
            ["txn_id", "savepoint_name"], ["seq"], _target=PrecedingMax("_savepoint")
        ),
    )
    return resolved.filter(op == "rollback_to").select(
        "txn_id",
        when(target.isNull(), col("commit_seq")).otherwise(seq).alias("seq"),
        coalesce(target, lit(_START_OF_LOG)).alias("_returns_to"),
    )
