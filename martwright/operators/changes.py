"""INSERT, UPDATE and DELETE semantics as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from martwright.operators.joins import lookup_join

OUTCOME_COLUMN = "outcome"


class UpdateResult(NamedTuple):
    """The updated table and the rows whose update was rejected."""

    table: DataFrame
    refused: DataFrame


def conform(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Conform `rows` to the columns and types of `schema`, like an INSERT with a column list.

    Missing columns take their default (a literal or an expression such as `localtimestamp()`), or
    null if they have none. Explicit nulls are preserved. Columns not in `schema` raise ValueError.
    """
    input_columns, defaults = set(rows.columns), defaults or {}
    if unknown_columns := input_columns - set(schema.names):
        raise ValueError(
            f"The table has no column {', '.join(sorted(unknown_columns))}."
        )
    values = {
        n: col(n) if n in input_columns else lit(defaults.get(n)) for n in schema.names
    }
    return rows.select(*(values[f.name].cast(f.dataType).alias(f.name) for f in schema))


def update_where(
    table: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None
) -> UpdateResult:
    """Apply `assignments` to the rows where `condition` is true, or to all rows if it is omitted.

    Assignments are evaluated against the original values, and column types are preserved. If any
    new value cannot be cast to its column's type, the row is left unchanged and added to `refused`.
    """
    should_update = lit(True) if condition is None else condition
    cast_values = {
        n: value.try_cast(table.schema[n].dataType) for n, value in assignments.items()
    }
    is_valid = lit(True)
    for name, value in assignments.items():
        is_valid &= value.isNull() | cast_values[name].isNotNull()
    updates = {
        n: when(should_update & is_valid, value).otherwise(col(n))
        for n, value in cast_values.items()
    }
    return UpdateResult(
        table.withColumns(updates), table.filter(should_update & ~is_valid)
    )


def update_from(
    table: DataFrame, staging: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> UpdateResult:
    """Update `columns` from staging rows with the same join key, including nulls. Never inserts.

    Adds an `outcome` column: `updated`, `unmatched`, or `conflict` if a key's staging rows have
    different values. All conflicting rows are rejected, to avoid picking one arbitrarily.
    """
    values = struct(*columns)
    staging_by_key = staging.groupBy(*on).agg(
        F.min(values).alias("_staged"),
        F.min(values).eqNullSafe(F.max(values)).alias("_agreed"),
    )
    is_consistent = col("_agreed")
    updates = {
        n: when(is_consistent, col("_staged")[n]).otherwise(col(n)) for n in columns
    }
    updates[OUTCOME_COLUMN] = (
        when(is_consistent, "updated")
        .when(~is_consistent, "conflict")
        .otherwise("unmatched")
    )
    updated = (
        lookup_join(table, staging_by_key, on)
        .withColumns(updates)
        .drop("_staged", "_agreed")
    )
    return UpdateResult(
        updated,
        lookup_join(staging, staging_by_key.filter(~is_consistent), on, "left_semi"),
    )


def find_unmatched_staging(
    table: DataFrame, staging: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the staging rows that are missing from or differ from `table`, which is keyed by `on`.

    Values are compared with null-safe equality. The `stored` struct holds the table's `columns`,
    and is null if the table has no row for the key.
    """
    stored = table.select(*on, struct(*columns).alias("stored"))
    return lookup_join(staging, stored, on).filter(
        ~col("stored").eqNullSafe(struct(*columns))
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where `condition` is true. Rows where it evaluates to null are kept."""
    return table.filter(~condition.eqNullSafe(True))
