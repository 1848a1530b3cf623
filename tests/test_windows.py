"""Tests that sliced windows match native Spark windows and split skewed groups."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings as examples
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    expr,
    lag,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from martwright.operators import measures as m
from martwright.operators.ordering import (
    desc,
    to_sort_columns,
    sort_rows,
    composite_sort_value,
)
from martwright.operators.slicing import (
    MIN_SLICE_ROWS_SETTING,
    SLICE,
    compute_slice_boundaries,
    with_slice,
)
from martwright.operators.windows import (
    WindowDefinition,
    sample_every_nth,
    with_row_number,
    with_windows,
)
from tests.support import assert_rows_equal, settings, table

VALUES = {
    "bigint": [-(2**63), -1, 0, 2**63 - 1],
    "decimal(12,2)": [Decimal("-0.01"), Decimal("0"), Decimal("9999999999.99")],
    "double": [-math.inf, -0.0, 0.0, 1.5, math.inf, math.nan],
    "date": [date(1, 1, 1), date(2020, 2, 29), date(9999, 12, 31)],
    "timestamp_ntz": [
        datetime(1969, 1, 1),
        datetime(2020, 1, 1),
        datetime(2020, 1, 1, 0, 0, 0, 1),
    ],
    "string": ["", '"', "a\n", "Ａ", "😀"],
}


def build_reference_window(keys, order_by):
    return Window.partitionBy(*keys).orderBy(*to_sort_columns(order_by))


@examples(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    cells=st.lists(
        st.tuples(*[st.sampled_from([None, 0, 1, 1, 1, 2])] * 3), min_size=25
    ),
    keys=st.sampled_from([["k"], []]),
    descending=st.booleans(),
    slice_rows=st.integers(1, 7),
)
def test_all_measures_match_native_windows(spark, cells, keys, descending, slice_rows):
    df = table(
        spark, "id int, k int, o int, v int", [(n, *c) for n, c in enumerate(cells)]
    )
    order_with_ties = [desc("o") if descending else "o"]
    unique_order = [*order_with_ties, "id"]
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        sliced_df = with_windows(
            df,
            WindowDefinition(
                keys, order_with_ties, rank=m.DenseRank(), total=m.RunningSum("v")
            ),
            WindowDefinition(
                keys,
                unique_order,
                number=m.RowNumber(),
                previous=m.Lag("v", default=-1),
                following=m.Lead("v"),
                highest=m.PrecedingMax("v"),
                lowest=m.PrecedingMin("v"),
            ),
        )
    tied_window = build_reference_window(keys, order_with_ties)
    unique_window = build_reference_window(keys, unique_order)
    preceding_window = unique_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        dense_rank().over(tied_window),
        F.sum("v").over(tied_window),
        row_number().over(unique_window),
        lag("v", 1, -1).over(unique_window),
        lead("v").over(unique_window),
        F.max("v").over(preceding_window),
        F.min("v").over(preceding_window),
    )
    assert_rows_equal(sliced_df, expected_df.collect())


@pytest.mark.parametrize("data_type", VALUES)
def test_row_number_follows_sort_order_for_each_type(spark, tiny_slices, data_type):
    choose = random.Random(1).choice
    values = [None, *VALUES[data_type]]
    rows = [(n, choose(values), choose(values)) for n in range(80)]
    df = table(spark, f"id int, a {data_type}, b {data_type}", rows)
    order_by = ["a" if data_type == "string" else desc("a"), "b", "id"]
    expected = [
        (row.id, n) for n, row in enumerate(sort_rows(df, order_by).collect(), start=1)
    ]
    assert_rows_equal(with_row_number(df, order_by, "n").select("id", "n"), expected)


def test_null_sorts_as_greatest_value(spark):
    df = table(spark, "v int", [(1,), (None,), (2,)])
    assert [row.v for row in sort_rows(df, ["v"]).collect()] == [1, 2, None]
    assert [row.v for row in sort_rows(df, [desc("v")]).collect()] == [None, 2, 1]


def test_descending_string_sort_key_raises_even_on_small_table(spark):
    with pytest.raises(TypeError, match="string"):
        with_row_number(table(spark, "v string", [("a",)]), [desc("v")], "n")


def test_sample_every_nth_selects_rows_at_multiples_of_step(spark, tiny_slices):
    sample_df = sample_every_nth(spark.range(100, 135), [desc("id")], 10, "n")
    assert_rows_equal(sample_df, [(125, 10), (115, 20), (105, 30)])


def test_only_skewed_group_is_split_and_slices_are_balanced(spark):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(300_000).withColumn("k", skewed_key)
    sort_key = composite_sort_value(df, ["id"])
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 5000}):
        (boundaries,) = compute_slice_boundaries(df, [(["k"], sort_key)], 300_000)
    slice_sizes_df = (
        with_slice(df, ["k"], sort_key, boundaries).groupBy("k", SLICE).count()
    )
    assert len(boundaries) == 1
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 12_000


def test_rows_with_identical_sort_keys_are_distributed_across_partitions(spark):
    df = spark.range(40_000).select(
        "id", *(expr("id div 99999").alias(name) for name in "ko")
    )
    conf = {
        MIN_SLICE_ROWS_SETTING: 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        running_sum_df = with_windows(
            df, WindowDefinition(["k"], ["o"], total=m.RunningSum("id"))
        )
        partition_counts = (
            running_sum_df.groupBy(spark_partition_id(), "total").count().collect()
        )
    assert {row.total for row in partition_counts} == {sum(range(40_000))}
    assert max(row["count"] for row in partition_counts) < 8000


def test_codegen_for_many_slice_boundaries_stays_under_jit_method_size_limit(
    spark, capsys
):
    df = spark.range(70_000).withColumn("payload", col("id").cast("string"))
    sort_key = composite_sort_value(df, ["id"])
    boundaries = {
        0: [f'{{"_group":0,"position":{{"k0":false,"k1":{n}}}}}' for n in range(65_536)]
    }
    sliced_df = with_slice(df, [], sort_key, boundaries)
    sliced_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
    assert sliced_df.filter(col(SLICE) == 2 * (col("id") + 1)).count() == 65_536
