"""Null handling and data skew behaviour of the join and ranking operators."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, when, xxhash64

from martwright.operators.joins import (
    lookup_join,
    not_in,
    salted_join,
    with_group_totals,
    with_exists_flag,
)
from martwright.operators.ordering import desc
from martwright.operators.ranking import (
    first_per_key,
    filter_max_per_key,
    last_per_key,
    top_n_per_key,
    top_n,
)
from tests.support import assert_rows_equal, get_final_plan, settings, table

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture
def scores(spark):
    rows = [
        ("a", 1, 5),
        ("a", 2, 5),
        ("a", 3, None),
        (None, 4, 1),
        (None, 5, 2),
        ("b", 6, None),
    ]
    return table(spark, "k string, id int, v int", rows)


def test_lookup_join_is_null_safe_only_with_match_nulls(spark):
    df = table(spark, "k int", [(0,), (None,)])
    lookup_df = table(spark, "k int, name string", [(0, "zero"), (None, "none")])
    assert_rows_equal(lookup_join(df, lookup_df, ["k"]), [(0, "zero"), (None, None)])
    assert_rows_equal(
        lookup_join(df, lookup_df, ["k"], match_nulls=True),
        [(0, "zero"), (None, "none")],
    )


def test_exists_flag_ignores_duplicate_lookup_keys(spark):
    df = table(spark, "k int", [(1,), (2,), (None,)])
    lookup_df = table(spark, "k int", [(1,), (1,), (None,)])
    assert_rows_equal(
        with_exists_flag(df, lookup_df, ["k"], "known"),
        [(1, True), (2, False), (None, False)],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], [True, True, True]),
        ([1], [False, True, None]),
        ([1, None], [False, None, None]),
    ],
)
def test_not_in_follows_three_valued_logic(spark, values, expected):
    keys = [1, 2, None]
    df, lookup_df = (
        table(spark, "k int", [(k,) for k in data]) for data in (keys, values)
    )
    result_df = with_exists_flag(df, lookup_df, ["k"], "found").select(
        "k", not_in(lookup_df, "k", "found")
    )
    assert_rows_equal(result_df, zip(keys, expected, strict=True))


def test_group_totals_match_unordered_window(scores):
    expected_df = scores.select("*", count("v").over(Window.partitionBy("k")))
    assert_rows_equal(
        with_group_totals(scores, ["k"], count("v")), expected_df.collect()
    )


def test_lookup_join_to_aggregate_splits_skewed_partition_unlike_plain_join(spark):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 999)
    df = spark.range(0, 100_000, numPartitions=8).select(
        xxhash64("id"), skewed_key.alias("k")
    )
    totals_df = df.groupBy("k").count()
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" not in get_final_plan(df.join(totals_df, "k", "left"))
        assert "skew=true" in get_final_plan(lookup_join(df, totals_df, ["k"]))


def test_salted_join_matches_plain_join(spark, scores):
    right_df = table(spark, "k string, w int", [("a", 1), ("a", 2), (None, 3)])
    assert_rows_equal(
        salted_join(scores, right_df, ["k"], "id"), scores.join(right_df, "k").collect()
    )


def test_first_and_last_per_key_sort_nulls_last(scores):
    first_df, last_df = (
        select_fn(scores, ["k"], ["v", "id"])
        for select_fn in (first_per_key, last_per_key)
    )
    assert_rows_equal(first_df, [("a", 1, 5), (None, 4, 1), ("b", 6, None)])
    assert_rows_equal(last_df, [("a", 3, None), (None, 5, 2), ("b", 6, None)])


def test_filter_max_per_key_keeps_all_ties(scores):
    assert_rows_equal(
        filter_max_per_key(scores, ["k"], "v"), [("a", 1, 5), ("a", 2, 5), (None, 5, 2)]
    )


def test_top_n_drops_ties_beyond_limit(scores):
    top_df = top_n(scores, [desc("v"), "id"], 3)
    assert_rows_equal(top_df.select("id", "place"), [(3, 1), (6, 2), (1, 3)])


def test_top_n_per_key_limits_each_group_before_shuffle(scores):
    top_df = top_n_per_key(scores, ["k"], [desc("id")], 2)
    assert_rows_equal(
        top_df.select("id", "place"), [(3, 1), (2, 2), (5, 1), (4, 2), (6, 1)]
    )
    assert "row_number(), 2, Partial" in get_final_plan(top_df)
