"""Compute the previous value for every change record in a batch.

A database trigger would run one query per changed row. These functions instead use a window over
the batch ordered by `seq`, seeded with the rows stored before the batch. Tracked values must be
non-null. Inputs are read multiple times and should be materialized. `stored` only needs to contain
the rows for the keys and owners present in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from martwright.folders import materialized
from martwright.operators.intervals import max_over_covering_intervals
from martwright.operators.joins import lookup_join
from martwright.operators.measures import PrecedingMax, Lead, Lag, RowNumber
from martwright.operators.windows import WindowDefinition, with_windows

OLD_VALUE_COLUMN = "old_value"
# Sentinel `seq` that sorts stored rows before every change in the batch.
BEFORE_BATCH = -(2**63)


def with_replaced_value(
    changes: DataFrame, stored: DataFrame, key: str, value: str
) -> DataFrame:
    """Add `old_value` for upserts into a table with one row per key. It is null for new keys."""
    windowed_df = with_windows(
        changes, WindowDefinition([key], ["seq"], _previous=Lag(value))
    )
    joined_df = lookup_join(windowed_df, _stored_values(stored, key, value), [key])
    return joined_df.select(
        *changes.columns, coalesce("_previous", "_stored").alias(OLD_VALUE_COLUMN)
    )


def with_superseded_value(
    changes: DataFrame, stored: DataFrame, key: str, owner: str, dated: str, value: str
) -> DataFrame:
    """Add `old_value` for inserts and updates (`op`) on a table with many dated rows per owner.

    For an update, it is the row's own previous value. For an insert, it is the value of the
    owner's latest row (by `dated`, then `key`) just before the change, or null if there is none.
    Versions are ordered by date, key and `seq`, so a single running maximum finds both the latest
    row and its current value.
    """
    versions_df = changes.withColumn("_version", struct(dated, key, "seq", value))
    windowed_df = with_windows(
        versions_df,
        WindowDefinition([key], ["seq"], _previous=Lag(value)),
        WindowDefinition([owner], ["seq"], _newest=PrecedingMax("_version")),
    )
    null_seq = lit(None).cast("bigint").alias("seq")
    latest_stored_df = stored.groupBy(owner).agg(
        F.max(struct(dated, key, null_seq, value)).alias("_stored_newest")
    )
    joined_df = lookup_join(windowed_df, latest_stored_df, [owner])
    joined_df = lookup_join(joined_df, _stored_values(stored, key, value), [key])
    latest_value = greatest("_newest", "_stored_newest")[value]
    old_value = when(col("op") == "insert", latest_value).otherwise(
        coalesce("_previous", "_stored")
    )
    return joined_df.select(*changes.columns, old_value.alias(OLD_VALUE_COLUMN))


@contextmanager
def with_remaining_value(
    changes: DataFrame, stored: DataFrame, key: str, owner: str, dated: str, value: str
) -> Iterator[DataFrame]:
    """Add `old_value` like `with_superseded_value`, but also support deletes.

    The yielded DataFrame is only valid inside the `with` block.

    A version is in effect from its position in the owner's change sequence until the next change
    to its row. Versions still current after the batch only need a running maximum. Expired versions
    are treated as intervals, and each insert uses the greatest version that covers its position.
    """
    baseline_df = stored.select(
        key, owner, dated, value, lit(BEFORE_BATCH).alias("seq")
    )
    events_df = changes.unionByName(baseline_df, allowMissingColumns=True)
    version = when(~col("op").eqNullSafe("delete"), struct(dated, key, value))
    key_window = WindowDefinition(
        [key], ["seq"], _previous=Lag(value), _until=Lead("seq")
    )
    owner_window = WindowDefinition(
        [owner], ["seq", key], _turn=RowNumber(), _newest=PrecedingMax("_lasting")
    )
    final_version = when(col("_until").isNull(), version)
    with (
        materialized(
            with_windows(events_df, key_window).withColumn("_lasting", final_version)
        ) as windowed_df,
        materialized(with_windows(windowed_df, owner_window)) as numbered_df,
    ):
        batch_df = numbered_df.filter(col("op").isNotNull())
        interval_ends_df = batch_df.select(
            col("seq").alias("_until"), col("_turn").alias("end")
        )
        intervals_df = numbered_df.join(interval_ends_df, "_until").select(
            owner, (col("_turn") + 1).alias("start"), "end", version.alias("_passing")
        )
        inserts_df = batch_df.filter(col("op") == "insert").select(owner, "_turn")
        covering_df = max_over_covering_intervals(
            inserts_df, intervals_df, [owner], "_turn", "_passing"
        )
        latest_value = greatest("_newest", "_passing")[value]
        old_value = when(col("op") == "insert", latest_value).otherwise(
            col("_previous")
        )
        joined_df = batch_df.join(covering_df, [owner, "_turn"], "left")
        yield joined_df.select(*changes.columns, old_value.alias(OLD_VALUE_COLUMN))


def _stored_values(stored: DataFrame, key: str, value: str) -> DataFrame:
    return stored.select(key, col(value).alias("_stored"))
