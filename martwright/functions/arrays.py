"""Array search functions that treat null elements as non-matching.

Spark returns null when no match is found in an array that contains a null. These predicates return
false instead, and return null only for a null array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrays_overlap,
    coalesce,
    lit,
    nullif,
    when,
)


def contains_all(array: Column, values: Sequence[object]) -> Column:
    """Return whether the array contains all of `values`."""
    is_match = lit(True)
    for value in values:
        is_match &= array_contains(array, value)
    return _false_unless_null_array(array, is_match)


def contains_any(array: Column, values: Sequence[object]) -> Column:
    """Return whether the array contains at least one of `values`."""
    return _false_unless_null_array(array, arrays_overlap(array, lit(list(values))))


def position_of(array: Column, value: object) -> Column:
    """Return the 1-based index of the first occurrence of `value`, or null if not found."""
    return nullif(array_position(array, value), lit(0))


def _false_unless_null_array(array: Column, is_match: Column) -> Column:
    return when(array.isNotNull(), coalesce(is_match, lit(False)))
