"""Window functions that can be computed over slices of a partition. See `windows.with_windows`."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    dense_rank,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from martwright.functions.numbers import add_ignore_nulls
from martwright.operators.slicing import is_tie_slice


class WindowMeasure(ABC):
    """A window function decomposed into a slice-local result and a carry from the other slices."""

    # Whether tied rows get the same value, in which case they can be processed in separate tasks.
    shared_by_ties = False

    @abstractmethod
    def whole(self, window: WindowSpec) -> Column:
        """Return the result over an unsliced window partition."""

    def local(self, window: WindowSpec) -> Column:
        """Return the partial result computed within the row's own slice."""
        return self.whole(window)

    @abstractmethod
    def summary(self, sort_value: Column) -> Column:
        """Return the slice aggregate used by other slices. `sort_value` ascends in window order."""

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the value carried into a slice, given a window over its partition's summaries."""
        return F.sum(summary).over(_preceding_rows(slice_window))

    def combine(self, local: Column, carry: Column) -> Column:
        """Merge `local` and `carry` into the final result. `carry` is null in unsliced partitions."""
        return add_ignore_nulls(local, carry)


class RowNumber(WindowMeasure):
    """Row number starting at 1. The sort order should have no ties within a partition."""

    def whole(self, window: WindowSpec) -> Column:
        return row_number().over(window).cast("bigint")

    def summary(self, sort_value: Column) -> Column:
        return count("*")


class DenseRank(WindowMeasure):
    """Rank of each distinct sort value, starting at 1 with no gaps."""

    shared_by_ties = True

    def whole(self, window: WindowSpec) -> Column:
        return dense_rank().over(window).cast("bigint")

    def summary(self, sort_value: Column) -> Column:
        return count_distinct(sort_value)


@dataclass(frozen=True)
class RunningSum(WindowMeasure):
    """Cumulative sum through the current row and its ties; null until the first non-null value."""

    column: str
    shared_by_ties = True

    def whole(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(window)

    def local(self, window: WindowSpec) -> Column:
        """Return the running sum within the slice, or null for a tie slice.

        A tie slice may span several tasks, so its own sum is included in the carry instead.
        """
        return when(is_tie_slice(), None).otherwise(self.whole(window))

    def summary(self, sort_value: Column) -> Column:
        return F.sum(self.column)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return add_ignore_nulls(
            super().carry(summary, slice_window), when(is_tie_slice(), summary)
        )


@dataclass(frozen=True)
class _OffsetMeasure(WindowMeasure):
    """Base for lag and lead. Wraps values in a struct to distinguish a null from a missing row."""

    column: str
    default: object = None

    def whole(self, window: WindowSpec) -> Column:
        return self.shift(self.column, 1, self.default).over(window)

    def local(self, window: WindowSpec) -> Column:
        return self.shift(struct(self.column)).over(window)

    def summary(self, sort_value: Column) -> Column:
        return self.edge(struct(self.column), sort_value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return self.shift(summary).over(slice_window)

    def combine(self, local: Column, carry: Column) -> Column:
        adjacent_row = coalesce(local, carry)
        return when(adjacent_row.isNull(), self.default).otherwise(
            adjacent_row[self.column]
        )


class Lag(_OffsetMeasure):
    """The previous row's value, even if null, or `default` for the first row of a partition."""

    shift = staticmethod(lag)
    edge = staticmethod(max_by)


class Lead(_OffsetMeasure):
    """The next row's value, even if null, or `default` for the last row of a partition."""

    shift = staticmethod(lead)
    edge = staticmethod(min_by)


@dataclass(frozen=True)
class _PrecedingExtremum(WindowMeasure):
    column: str

    def whole(self, window: WindowSpec) -> Column:
        return self.over_rows(self.column).over(_preceding_rows(window))

    def summary(self, sort_value: Column) -> Column:
        return self.over_rows(self.column)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return self.over_rows(summary).over(_preceding_rows(slice_window))

    def combine(self, local: Column, carry: Column) -> Column:
        return self.of_two(local, carry)


class PrecedingMax(_PrecedingExtremum):
    """The maximum non-null value over the preceding rows of the partition."""

    over_rows = staticmethod(F.max)
    of_two = staticmethod(greatest)


class PrecedingMin(_PrecedingExtremum):
    """The minimum non-null value over the preceding rows of the partition."""

    over_rows = staticmethod(F.min)
    of_two = staticmethod(least)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
