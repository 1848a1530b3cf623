"""Validity periods and month-end snapshots. A null end date marks an open-ended period.

Month-end metrics are accumulated from monthly deltas, so input rows are never exploded into one
row per month covered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from martwright.folders import materialize
from martwright.functions.dates import month_end, month_number
from martwright.operators.measures import PrecedingMax, Lead, RunningSum
from martwright.operators.ranking import last_per_key
from martwright.operators.windows import WindowDefinition, with_windows

_OPEN_END_SENTINEL = 2**31 - 1


def collapse_periods(
    df: DataFrame, key_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return one period per key, from earliest start to latest end; open-ended if any period is."""
    latest_end = when(count(end_col) == count("*"), F.max(end_col))
    return df.groupBy(*key_cols).agg(
        F.min(start_col).alias(start_col), latest_end.alias(end_col)
    )


def find_gaps_and_overlaps(
    periods_df: DataFrame,
    owner_col: str,
    start_col: str,
    end_col: str,
    tiebreaker_col: str,
) -> DataFrame:
    """Return periods that do not start the day after the latest end of the owner's earlier periods.

    `problem` is `gap` or `overlap`, and `days` is its length, or null when two open-ended periods
    overlap indefinitely. `periods_df` should be materialized.
    """
    last_day = col("_last_day")
    covered_until = col("_covered")
    windowed_df = with_windows(
        periods_df.withColumn(
            "_last_day",
            coalesce(unix_date(end_col), lit(_OPEN_END_SENTINEL)).cast("bigint"),
        ),
        WindowDefinition(
            [owner_col], [start_col, tiebreaker_col], _covered=PrecedingMax("_last_day")
        ),
    )
    gap_days = unix_date(start_col) - covered_until - 1
    overlap_end = least(covered_until, last_day)
    overlap_days = when(
        overlap_end < _OPEN_END_SENTINEL, overlap_end - unix_date(start_col) + 1
    )
    return windowed_df.filter(gap_days != 0).select(
        *periods_df.columns,
        when(gap_days > 0, "gap").otherwise("overlap").alias("problem"),
        when(gap_days > 0, gap_days).otherwise(overlap_days).alias("days"),
    )


def count_members_at_month_ends(
    periods_df: DataFrame, group_col: str, member_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Count each group's distinct active `members` at every `month_end` covered by its periods.

    Start and end dates are inclusive. Open-ended periods extend to the latest month in the input.
    """
    # One row per member and start month, so the number of months bounds each window partition.
    spans_df = periods_df.groupBy(
        group_col, member_col, month_number(col(start_col)).alias("_first")
    ).agg(
        F.max(
            coalesce(month_number(date_add(end_col, 1)), lit(_OPEN_END_SENTINEL))
        ).alias("_stop"),
        F.max(month_number(coalesce(end_col, start_col))).alias("_named"),
    )
    member_window = Window.partitionBy(group_col, member_col).orderBy("_first")
    covered_until = F.max("_stop").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_df = spans_df.withColumn("_first", greatest("_first", covered_until))
    start_delta = struct(col("_first").alias("_month"), lit(1).alias("members"))
    end_delta = struct(
        greatest("_first", "_stop").alias("_month"), lit(-1).alias("members")
    )
    deltas_df = disjoint_df.select(
        group_col, "_named", inline(array(start_delta, end_delta))
    )
    return _accumulate_monthly_deltas(deltas_df, [group_col], ["members"]).filter(
        col("members") > 0
    )


def aggregate_as_of_month_ends(
    df: DataFrame, owner_col: str, date_col: str, tiebreaker_col: str, value_col: str
) -> DataFrame:
    """Return the count (`owners`) and sum (`total`) of the rows in effect at each `month_end`.

    An owner's effective row is its latest by `date_col`, then `tiebreaker_col`, on or before the
    month end. The output covers every month from the earliest date to the latest.
    """
    month = month_number(col(date_col)).alias("_month")
    projected_df = df.select(owner_col, month, date_col, tiebreaker_col, value_col)
    # One row per owner and month, so the number of months bounds each window partition.
    monthly_df = last_per_key(
        projected_df, [owner_col, "_month"], [date_col, tiebreaker_col]
    )
    owner_window = Window.partitionBy(owner_col).orderBy("_month")
    deltas_df = monthly_df.select(
        "_month",
        col("_month").alias("_named"),
        (row_number().over(owner_window) == 1).cast("int").alias("owners"),
        (col(value_col) - lag(value_col, 1, 0).over(owner_window)).alias("total"),
    )
    return _accumulate_monthly_deltas(deltas_df, [], ["owners", "total"])


def _accumulate_monthly_deltas(
    deltas_df: DataFrame, key_cols: Sequence[str], delta_cols: Sequence[str]
) -> DataFrame:
    """Convert per-`_month` deltas to running totals for every month up to the maximum `_named`."""
    monthly_df = materialize(
        deltas_df.groupBy(*key_cols, "_month").agg(
            F.max("_named").alias("_named"),
            *(F.sum(name).alias(f"_{name}") for name in delta_cols),
        )
    )
    running_sums = {name: RunningSum(f"_{name}") for name in delta_cols}
    totals_df = with_windows(
        monthly_df,
        WindowDefinition(key_cols, ["_month"], _next=Lead("_month"), **running_sums),
    )
    fill_until = least(col("_next") - 1, monthly_df.agg(F.max("_named")).scalar())
    return (
        totals_df.withColumn("_until", fill_until)
        .filter(col("_month") <= col("_until"))
        .withColumn("_month", explode(sequence("_month", "_until")))
        .select(*key_cols, month_end(col("_month")).alias("month_end"), *delta_cols)
    )
