"""Select the first, last or top-ranked rows of a table or of each group.

Every operator here reduces each input partition before the shuffle, so a reducer receives only a
few rows per partition for each group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from martwright.operators.joins import lookup_join
from martwright.operators.ordering import (
    SortOrder,
    to_sort_columns,
    sort_rows,
    composite_sort_value,
)


def first_per_key(rows: DataFrame, keys: Sequence[str], by: SortOrder) -> DataFrame:
    """Return the first row per key, ordered by `by`, which should be unique within each key."""
    return _select_row_per_key(rows, keys, by, min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], by: SortOrder) -> DataFrame:
    """Return the last row per key, ordered by `by`, which should be unique within each key."""
    return _select_row_per_key(rows, keys, by, max_by)


def top_n(rows: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top `n` rows of the table, with their 1-based rank as `place`."""
    rank = row_number().over(Window.orderBy(*to_sort_columns(order)))
    return sort_rows(rows, order).limit(n).withColumn("place", rank.cast("bigint"))


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based rank as `place`.

    Spark also applies the limit before the shuffle when `n` is at most
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*to_sort_columns(order)))
    return rows.withColumn("place", rank).filter(col("place") <= n)


def filter_max_per_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the rows with the maximum non-null `column` value per key, including all ties."""
    max_values = (
        rows.dropna(subset=[column]).groupBy(*keys).agg(F.max(column).alias(column))
    )
    return lookup_join(rows, max_values, [*keys, column], "left_semi", match_nulls=True)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    by: SortOrder,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    selected = rows.groupBy(*keys).agg(
        agg_func(payload, composite_sort_value(rows, by)).alias("_row")
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )
