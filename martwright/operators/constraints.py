"""Database-style constraints, implemented as checks that report or reject violations.

Parquet does not enforce constraints, so each job decides whether to report violations, quarantine
invalid rows with `with_rejection_reason`, or fail with `assert_no_violations` or `enforce_rules`
before a table is modified.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType

REASON_COLUMN = "reason"
_MAX_ERROR_EXAMPLES = 5

TableReader = Callable[[str], DataFrame]


class ConstraintViolation(ValueError):
    """Raised when rows violate an enforced constraint."""


class Rule(NamedTuple):
    """A row-level validation rule. As in SQL, it fails only if `holds` is false; null passes."""

    name: str
    holds: Column


def required(column: str, name: str | None = None) -> Rule:
    """Build a rule that requires `column` to be non-null."""
    return Rule(name or f"{column}_required", col(column).isNotNull())


def max_length(column: str, limit: int, name: str | None = None) -> Rule:
    """Build a rule that limits `column` to at most `limit` characters."""
    return Rule(name or f"{column}_length", length(column) <= limit)


def fits_type(column: str, data_type: str, name: str | None = None) -> Rule:
    """Build a rule that requires `column` to be castable to `data_type`, e.g. a narrower decimal."""
    value = col(column)
    return Rule(
        name or f"{column}_type", value.isNull() | value.try_cast(data_type).isNotNull()
    )


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule the row violates, or null if all rules pass."""
    return coalesce(*_violated_rule_names(rules))


def with_rejection_reason(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a `reason` column with the name of the first violated rule, or null for valid rows."""
    return df.withColumn(REASON_COLUMN, first_violated_rule(rules))


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows with a null `reason`, dropping that column."""
    return checked_df.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def refused(checked_df: DataFrame) -> DataFrame:
    """Return the rejected rows, i.e. those with a non-null `reason`."""
    return checked_df.filter(col(REASON_COLUMN).isNotNull())


def find_rule_violations(
    df: DataFrame, rules: Sequence[Rule], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per violation, with `keep_cols` and `rule_name`, in a single pass."""
    rule_name = explode(array(*_violated_rule_names(rules))).alias("rule_name")
    invalid_df = df.filter(first_violated_rule(rules).isNotNull())
    return invalid_df.select(*keep_cols, rule_name).filter(col("rule_name").isNotNull())


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `df` with a lazy assertion that fails on any row that violates a rule.

    A violation aborts the entire write of the result. The check needs no extra pass over the data.
    """
    violated_rule = first_violated_rule(rules)
    assertion = assert_true(
        violated_rule.isNull(), concat(lit("A row breaks the rule "), violated_rule)
    )
    return df.filter(assertion.isNull())


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return duplicate keys with their `row_count`. Keys containing a null are ignored."""
    non_null_df = df.dropna(subset=list(key_cols))
    return _count_keys(non_null_df, key_cols, *agg_exprs).filter(col("row_count") > 1)


def find_primary_key_violations(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return invalid keys with their `row_count` and `violation` (`null_key` or `duplicate_key`)."""
    rules = [required(column, "null_key") for column in key_cols]
    rules.append(Rule("duplicate_key", col("row_count") == 1))
    checked_df = with_rejection_reason(_count_keys(df, key_cols, *agg_exprs), rules)
    return refused(checked_df).withColumnRenamed(REASON_COLUMN, "violation")


def assert_no_violations(violations_df: DataFrame, context: str) -> None:
    """Raise `ConstraintViolation` with a few example rows if `violations_df` is not empty."""
    if examples := violations_df.take(_MAX_ERROR_EXAMPLES):
        examples_text = "; ".join(str(row.asDict()) for row in examples)
        raise ConstraintViolation(
            f"Violations in {context}, for example: {examples_text}"
        )


class TableKey(NamedTuple):
    """A table name and the columns that form a key in that table."""

    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class NotNull:
    """A NOT NULL constraint on columns of a table. Violations are reported per column."""

    table: str
    columns: Sequence[str]

    @property
    def name(self) -> str:
        return f"{self.table}_required"

    def nulls(self, read_table: TableReader) -> DataFrame:
        """Return one row per null, with the column name in `value`.

        Predicate pushdown skips Parquet row groups that contain no nulls.
        """
        rules = [required(column, column) for column in self.columns]
        null_rows_df = read_table(self.table).filter(~_all_not_null(self.columns))
        violations_df = find_rule_violations(null_rows_df, rules, []).toDF("value")
        return violations_df.withColumn("rule_name", lit(self.name))


class _KeyConstraint:
    """Base for constraints that limit a value's row count in `key`, given its count in `target`."""

    table: str
    columns: Sequence[str]

    @property
    def key(self) -> TableKey:
        return TableKey(self.table, tuple(self.columns))

    @property
    def target(self) -> TableKey:
        return self.key


@dataclass(frozen=True)
class Unique(_KeyConstraint):
    """A UNIQUE constraint on columns of a table. Keys containing a null are exempt."""

    table: str
    columns: Sequence[str]

    @property
    def name(self) -> str:
        return f"{self.table}_unique"

    def is_broken(
        self, key_not_null: Column, row_count: Column, target_count: Column
    ) -> Column:
        return key_not_null & (row_count > 1)


@dataclass(frozen=True)
class PrimaryKey(_KeyConstraint):
    """A PRIMARY KEY constraint: the key must be non-null and unique."""

    table: str
    columns: Sequence[str]

    @property
    def name(self) -> str:
        return f"{self.table}_key"

    def is_broken(
        self, key_not_null: Column, row_count: Column, target_count: Column
    ) -> Column:
        return row_count > when(key_not_null, 1).otherwise(0)


@dataclass(frozen=True)
class ForeignKey(_KeyConstraint):
    """A FOREIGN KEY constraint: `columns` must reference a row of `parent`.

    `parent_columns` defaults to the same names as `columns`. Keys containing a null are exempt.
    """

    name: str
    table: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str] = ()

    @property
    def target(self) -> TableKey:
        return TableKey(self.parent, tuple(self.parent_columns or self.columns))

    def is_broken(
        self, key_not_null: Column, row_count: Column, target_count: Column
    ) -> Column:
        return key_not_null & (row_count > 0) & (target_count == 0)


Constraint = NotNull | Unique | PrimaryKey | ForeignKey


def audit_constraints(
    constraints: Sequence[Constraint], read_table: TableReader
) -> DataFrame:
    """Return one row per violating value, with `rule_name`, `value` as a string, and `row_count`.

    Each constraint is a limit on the row count per value. All constraints with the same key types
    can therefore be checked with one scan per table and a single aggregation. No join is needed,
    so skewed keys add no cost.
    """
    null_dfs = []
    constraints_by_types = defaultdict(list)
    for constraint in constraints:
        if isinstance(constraint, NotNull):
            null_dfs.append(constraint.nulls(read_table))
        else:
            constraints_by_types[
                _common_types(read_table, constraint.key, constraint.target)
            ].append(constraint)
    violation_dfs = [
        _find_key_violations(group, key_types, read_table)
        for key_types, group in constraints_by_types.items()
    ]
    if null_dfs:
        violation_dfs.append(
            _count_keys(reduce(DataFrame.union, null_dfs), ["rule_name", "value"])
        )
    return reduce(DataFrame.union, violation_dfs)


def _violated_rule_names(rules: Sequence[Rule]) -> list[Column]:
    return [when(~rule.holds, rule.name) for rule in rules]


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(operator.and_, map(isnotnull, columns))


def _count_keys(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    return df.groupBy(*key_cols).agg(count("*").alias("row_count"), *agg_exprs)


def _common_types(read_table: TableReader, *keys: TableKey) -> tuple[DataType, ...]:
    key_dfs = (
        read_table(table).select(*columns) for table, columns in dict.fromkeys(keys)
    )
    return tuple(field.dataType for field in reduce(DataFrame.union, key_dfs).schema)


def _count_key_occurrences(
    key_groups: Sequence[Sequence[TableKey]],
    key_schema: Mapping[str, DataType],
    read_table: TableReader,
) -> DataFrame:
    """Count each value per key group (`family`); `rows_<n>` is its count in the group's nth key."""
    structs_by_table = defaultdict(list)
    for group_index, key_group in enumerate(key_groups):
        for key_index, (table, columns) in enumerate(key_group):
            column_aliases = zip(columns, key_schema, strict=True)
            key_fields = [
                col(column).cast(key_schema[name]).alias(name)
                for column, name in column_aliases
            ]
            tag_fields = [
                lit(group_index).alias("family"),
                lit(key_index).alias("member"),
            ]
            structs_by_table[table].append(struct(*tag_fields, *key_fields))
    key_dfs = (
        read_table(table).select(inline(array(*structs)))
        for table, structs in structs_by_table.items()
    )
    key_indexes = range(max(map(len, key_groups)))
    count_exprs = [count_if(col("member") == n).alias(f"rows_{n}") for n in key_indexes]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("family", *key_schema)
        .agg(*count_exprs)
    )


def _find_key_violations(
    constraints: Sequence[Constraint],
    key_types: Sequence[DataType],
    read_table: TableReader,
) -> DataFrame:
    """Find violations of constraints that share the same key types.

    A key and the foreign keys that reference it are counted together as one key group.
    """
    key_groups = {constraint.target: [constraint.target] for constraint in constraints}
    for constraint in constraints:
        if constraint.key not in key_groups[constraint.target]:
            key_groups[constraint.target].append(constraint.key)
    key_schema = {
        f"key_{index}": data_type for index, data_type in enumerate(key_types)
    }

    def build_violation_expr(constraint: Constraint) -> Column:
        in_group = col("family") == list(key_groups).index(constraint.target)
        row_count = col(f"rows_{key_groups[constraint.target].index(constraint.key)}")
        is_violated = in_group & constraint.is_broken(
            _all_not_null(list(key_schema)), row_count, col("rows_0")
        )
        rule_name = lit(constraint.name).alias("rule_name")
        return when(is_violated, struct(rule_name, row_count.alias("row_count")))

    violation_exprs = [build_violation_expr(constraint) for constraint in constraints]
    key_string = concat_ws("/", *(col(name).cast("string") for name in key_schema))
    return (
        _count_key_occurrences(list(key_groups.values()), key_schema, read_table)
        .filter(coalesce(*violation_exprs).isNotNull())
        .select(key_string.alias("value"), inline(array(*violation_exprs)))
        .filter(col("rule_name").isNotNull())
        .select("rule_name", "value", "row_count")
    )
