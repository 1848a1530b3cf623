"""Exact window functions that scale to skewed groups and unpartitioned windows.

Spark sends each window partition to one task, so a skewed key (such as a customer with a third of
all payments) or a global row number stalls the cluster. This module splits such groups into
contiguous slices. Each slice runs the ordinary window function and is then adjusted by a carry
value from the other slices: the preceding row count, sum or last value. Carry values come from one
summary row per slice. The table itself is shuffled once per window, as with a native window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, when, xxhash64

from martwright.operators.measures import WindowMeasure, RowNumber
from martwright.operators.ordering import (
    SortOrder,
    to_sort_columns,
    composite_sort_value,
)
from martwright.operators.slicing import (
    SLICE,
    SliceBoundaries,
    compute_slice_boundaries,
    is_tie_slice,
    split_by_group_size,
    with_slice,
)


class WindowDefinition:
    """Named measures over a window partitioned by `keys` (global if empty), sorted by `order`."""

    def __init__(
        self, keys: Sequence[str], order: SortOrder, /, **measures: WindowMeasure
    ) -> None:
        self.keys = list(keys)
        self.order = order
        self.measures = measures

    def spec(self, *extra_keys: str | Column) -> WindowSpec:
        """Return the Spark window spec, additionally partitioned by `extra_keys`."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *to_sort_columns(self.order)
        )


def with_windows(rows: DataFrame, *windows: WindowDefinition) -> DataFrame:
    """Add every window's measures to `rows` as new columns.

    This eagerly counts `rows` and samples it if it is large. Sliced groups are scanned again to
    compute their summaries. `rows` must therefore be deterministic, and should be materialized
    first if it is expensive to compute.
    """
    orders = [
        (window.keys, composite_sort_value(rows, window.order)) for window in windows
    ]
    boundaries = dict(
        zip(windows, compute_slice_boundaries(rows, orders, rows.count()), strict=True)
    )

    def apply_window(df: DataFrame, window: WindowDefinition) -> DataFrame:
        if not boundaries[window]:
            return _apply_unsliced_window(df, window)
        return _apply_sliced_window(
            df,
            window,
            boundaries[window],
            _compute_slice_carries(rows, window, boundaries[window]),
        )

    keys = windows[0].keys
    same_key_windows = [window for window in windows if window.keys == keys]
    sliced_groups = {
        group for window in same_key_windows for group in boundaries[window]
    }
    if not (keys and sliced_groups and len(same_key_windows) > 1):
        return reduce(apply_window, windows, rows)
    # Each sort order slices a large group differently, but the small groups can share one shuffle.
    large_groups, small_groups = split_by_group_size(rows, keys, sliced_groups)
    combined = reduce(apply_window, same_key_windows, large_groups).unionByName(
        reduce(_apply_unsliced_window, same_key_windows, small_groups)
    )
    result = reduce(
        apply_window,
        [window for window in windows if window not in same_key_windows],
        combined,
    )
    return result.select(
        *rows.columns, *(name for window in windows for name in window.measures)
    )


def with_row_number(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a consecutive, 1-based global row number. `order` should be unique across all rows."""
    return with_windows(rows, WindowDefinition([], order, **{output_col: RowNumber()}))


def sample_every_nth(
    rows: DataFrame, order: SortOrder, step: int, output_col: str
) -> DataFrame:
    """Take a systematic sample of every `step`-th row, with its row number as `output_col`."""
    if step < 1:
        raise ValueError("The step of a systematic sample must be at least 1.")
    return with_row_number(rows, order, output_col).filter(col(output_col) % step == 0)


def _apply_unsliced_window(rows: DataFrame, window: WindowDefinition) -> DataFrame:
    spec = window.spec()
    return rows.withColumns(
        {name: measure.whole(spec) for name, measure in window.measures.items()}
    )


def _compute_slice_carries(
    rows: DataFrame, window: WindowDefinition, boundaries: SliceBoundaries
) -> DataFrame:
    """Return one row of carry values per slice, with all columns prefixed by `_carry_`."""
    sort_value = composite_sort_value(rows, window.order)
    large_groups, _ = split_by_group_size(rows, window.keys, boundaries)
    sliced = with_slice(large_groups, window.keys, sort_value, boundaries)
    summaries = sliced.groupBy(*window.keys, SLICE).agg(
        *(
            measure.summary(sort_value).alias(name)
            for name, measure in window.measures.items()
        )
    )
    carry_spec = Window.partitionBy(*window.keys).orderBy(SLICE)
    columns = {name: col(name) for name in (*window.keys, SLICE)}
    columns |= {
        name: m.carry(col(name), carry_spec) for name, m in window.measures.items()
    }
    return summaries.select(
        *(value.alias(f"_carry_{name}") for name, value in columns.items())
    )


def _apply_sliced_window(
    rows: DataFrame,
    window: WindowDefinition,
    boundaries: SliceBoundaries,
    carries: DataFrame,
) -> DataFrame:
    spec = window.spec(SLICE)
    if all(measure.shared_by_ties for measure in window.measures.values()):
        spec = window.spec(SLICE, when(is_tie_slice(), xxhash64(*rows.columns)))
    sliced = with_slice(
        rows, window.keys, composite_sort_value(rows, window.order), boundaries
    )
    partial_values = sliced.withColumns(
        {name: measure.local(spec) for name, measure in window.measures.items()}
    )
    join_conditions = [
        col(k).eqNullSafe(col(f"_carry_{k}")) for k in (*window.keys, SLICE)
    ]
    # Safe to broadcast: the number of slices is bounded regardless of table size.
    joined = partial_values.join(broadcast(carries), join_conditions, "left")
    output_schema = _apply_unsliced_window(rows, window).schema
    final_values = {
        name: measure.combine(col(name), col(f"_carry_{name}")).cast(
            output_schema[name].dataType
        )
        for name, measure in window.measures.items()
    }
    return joined.withColumns(final_values).select(*rows.columns, *final_values)
