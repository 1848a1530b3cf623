"""Set differences between two tables, or between the successive versions of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from martwright.folders import materialize
from martwright.operators.joins import lookup
from martwright.operators.measures import Next, Previous
from martwright.operators.windows import Over, with_windows

CHANGE_KIND = "change_kind"


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return `new EXCEPT old` as `added` and `old EXCEPT new` as `removed`, in one shuffle.

    Columns are compared by position and named as in `new`. Null equals null; repeats count once.
    """
    both = new.select("*", lit(True).alias("_is_new")).union(
        old.select("*", lit(False))
    )
    kind = when(bool_and("_is_new"), "added").when(~bool_or("_is_new"), "removed")
    return (
        both.groupBy(*new.columns)
        .agg(kind.alias(CHANGE_KIND))
        .dropna(subset=[CHANGE_KIND])
    )


def version_changes(rows: DataFrame, version: str) -> DataFrame:
    """Compare the rows of every `version` but the first with those of the next smaller one."""
    neighbours = Over([], [version], _previous=Previous(version), _next=Next(version))
    versions = with_windows(materialize(rows.select(version).distinct()), neighbours)
    placed = lookup(rows, versions, [version])
    old = placed.dropna(subset=["_next"]).withColumn(version, col("_next"))
    new = placed.dropna(subset=["_previous"])
    return table_changes(old.select(*rows.columns), new.select(*rows.columns))
