"""Find the maximum value over the intervals that cover a point, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    explode,
    length,
    lit,
    sequence,
    when,
)

from martwright.operators.joins import lookup_join

_CELL_COLUMNS = ["_level", "_cell"]


def max_over_covering_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    key_cols: Sequence[str],
    point_col: str,
    value_col: str,
) -> DataFrame:
    """Return the maximum `value_col` over the intervals covering each point, per `key_cols`.

    Intervals are half-open, `[start, end)`, and positions are 1-based integers. Uncovered points
    are omitted. As in a segment tree, each interval is split into aligned cells with power-of-two
    sizes, at most two per size. Values are aggregated per cell, and each point looks up the cell
    containing it at each level. The cost is O(n log n) regardless of how many intervals overlap.
    """
    start, end = col("start"), col("end")
    start_cell = _cell_index(start - 1) + 1
    end_cell = _cell_index(end)
    boundary_cells = array(
        when(start_cell % 2 == 1, start_cell), when(end_cell % 2 == 1, end_cell - 1)
    )
    cells_df = (
        intervals_df.withColumn("_level", _explode_levels(end - start))
        .filter(start_cell < end_cell)
        .withColumn("_cell", explode(array_compact(boundary_cells)))
        .groupBy(*key_cols, *_CELL_COLUMNS)
        .agg(F.max(value_col).alias(value_col))
    )
    point_cells_df = points_df.withColumn("_level", _explode_levels(col(point_col)))
    point_cells_df = point_cells_df.withColumn("_cell", _cell_index(col(point_col)))
    matched_df = lookup_join(
        point_cells_df, cells_df, [*key_cols, *_CELL_COLUMNS], "inner"
    )
    return matched_df.groupBy(*key_cols, point_col).agg(
        F.max(value_col).alias(value_col)
    )


def _explode_levels(size: Column) -> Column:
    return explode(sequence(lit(0), length(F.bin(size)) - 1))


def _cell_index(position: Column) -> Column:
    return call_function("shiftright", position.cast("bigint"), col("_level"))
