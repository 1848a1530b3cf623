"""Sort orders that treat null as the largest value: ASC NULLS LAST and DESC NULLS FIRST."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    desc_nulls_first,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)


class SortKey(NamedTuple):
    """A sort column and its direction."""

    column: str
    descending: bool = False


SortOrder = Sequence[str | SortKey]


def desc(column: str) -> SortKey:
    """Return a descending sort key for `column`. Plain column names sort ascending."""
    return SortKey(column, descending=True)


def to_sort_keys(order_by: SortOrder) -> list[SortKey]:
    """Normalize `order_by` to sort keys, treating plain column names as ascending."""
    return [SortKey(key) if isinstance(key, str) else key for key in order_by]


def to_sort_columns(order_by: SortOrder) -> list[Column]:
    """Convert `order_by` to column expressions for `orderBy`."""
    return [
        desc_nulls_first(column) if descending else asc_nulls_last(column)
        for column, descending in to_sort_keys(order_by)
    ]


def composite_sort_value(df: DataFrame, order_by: SortOrder) -> Column:
    """Encode `order_by` as a single ascending struct, for comparisons, `min_by` and `max_by`.

    Descending keys must be numbers, dates or timestamps, because strings cannot be negated.
    """
    fields = []
    for column, descending in to_sort_keys(order_by):
        if descending:
            fields += [
                isnotnull(column),
                *_descending_sort_keys(col(column), df.schema[column].dataType),
            ]
        else:
            fields += [isnull(column), col(column)]
    return struct(*(field.alias(f"k{index}") for index, field in enumerate(fields)))


def sort_rows(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort `df` globally across all partitions."""
    return df.orderBy(*to_sort_columns(order_by))


def _descending_sort_keys(value: Column, data_type: DataType) -> list[Column]:
    match data_type:
        case IntegralType():
            return [bitwise_not(value)]
        case DecimalType():
            return [-value]
        case FloatType() | DoubleType():
            return [~isnan(value), -value]
        case DateType():
            return [-unix_date(value)]
        case TimestampType():
            return [-unix_micros(value)]
        case TimestampNTZType():
            return [lit("1970-01-01").cast(data_type) - value]
    raise TypeError(
        f"Cannot sort {data_type.simpleString()} downward here; sort it upward."
    )
