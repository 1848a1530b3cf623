"""Tests that inserts, updates and deletes follow SQL semantics for nulls and pre-update values."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, localtimestamp
from pyspark.sql.types import StructType

from martwright.operators.changes import (
    conform,
    delete_where,
    find_unmatched_staging,
    update_from,
    update_where,
)
from martwright.operators.unnest import unnest_parallel
from tests.support import assert_rows_equal, table


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    df = table(spark, "b int, a int", [(None, 1)])
    schema = StructType.fromDDL("a bigint, b int, c string, d int")
    assert_rows_equal(
        conform(df, schema, {"b": 7, "c": "filled"}), [(1, None, "filled", None)]
    )


def test_default_can_be_current_timestamp(spark):
    schema = StructType.fromDDL("id bigint, stamp timestamp_ntz")
    timestamp = (
        conform(spark.range(1), schema, {"stamp": localtimestamp()}).first().stamp
    )
    assert abs(timestamp.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_conform_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="no column id"):
        conform(spark.range(1), StructType.fromDDL("a int"))


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = table(
        spark, "a int, b int, go boolean", [(1, 2, True), (3, 4, False), (5, 6, None)]
    )
    swapped_df = update_where(df, {"a": col("b"), "b": col("a")}, col("go")).table
    assert_rows_equal(swapped_df, [(2, 1, True), (3, 4, False), (5, 6, None)])


def test_update_leaves_entire_row_unchanged_on_overflow(spark):
    low, high = Decimal("1.00"), Decimal("99.00")
    df = table(spark, "n int, rate decimal(4,2)", [(0, low), (0, high), (0, None)])
    result = update_where(df, {"n": lit(1), "rate": col("rate") + 1})
    assert result.table.dtypes == df.dtypes
    assert_rows_equal(result.table, [(1, low + 1), (0, high), (1, None)])
    assert_rows_equal(result.refused, [(0, high)])


def test_update_from_copies_nulls_never_inserts_and_rejects_conflicts(spark):
    target_df = table(spark, "k int, v int", [(1, 10), (2, 20), (3, 30), (4, 40)])
    staging_rows = [(1, 11), (1, 11), (2, None), (3, 33), (3, None), (9, 99), (None, 0)]
    result = update_from(
        target_df, table(spark, "k int, v int", staging_rows), ["k"], ["v"]
    )
    assert_rows_equal(
        result.table,
        [
            (1, 11, "updated"),
            (2, None, "updated"),
            (3, 30, "conflict"),
            (4, 40, "unmatched"),
        ],
    )
    assert_rows_equal(result.refused, [(3, 33), (3, None)])


def test_reconciliation_distinguishes_missing_row_from_null_value(spark):
    target_df = table(spark, "k int, v int", [(1, None), (2, 5)])
    staging_df = table(spark, "k int, v int", [(1, None), (1, 4), (2, 5), (3, None)])
    unmatched_df = find_unmatched_staging(target_df, staging_df, ["k"], ["v"])
    assert_rows_equal(unmatched_df, [(1, 4, (None,)), (3, None, None)])


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = table(spark, "v int", [(0,), (1,), (None,)])
    assert_rows_equal(delete_where(df, col("v") == 0), [(1,), (None,)])


def test_unnest_parallel_pads_shorter_arrays_with_nulls(spark):
    rows = [(1, ["x", None, "z"], [7]), (2, None, [8]), (3, [], None)]
    df = table(spark, "k int, a array<string>, b array<int>", rows)
    assert_rows_equal(
        unnest_parallel(df, ["a", "b"], "n"),
        [(1, 1, "x", 7), (1, 2, None, None), (1, 3, "z", None), (2, 1, None, 8)],
    )
