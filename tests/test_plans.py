"""Physical plan properties that determine whether the reports scale."""

from __future__ import annotations

import re

import pytest

from martwright.registry import QUERIES
from tests.support import get_final_plan, settings

FORBIDDEN_OPERATORS = ["CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"]


@pytest.mark.parametrize(
    "name",
    [
        "unconnected_city_pairs",
        "vacancy_counts_by_title",
        "grade_not_in_lookup",
        "salary_newest_other_order",
        "department_headcount",
    ],
)
def test_pairwise_queries_need_no_nested_loop_join_or_broadcast(
    spark, sample_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert not [
        node for node in (*FORBIDDEN_OPERATORS, "BroadcastExchange") if node in plan
    ]


@pytest.mark.parametrize("name", ["payment_sequence", "payment_total_order"])
def test_global_row_numbering_avoids_single_partition(spark, sample_dir, name):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    partition_keys = re.findall(r"row_number\(\) windowspecdefinition\((\w+)#", plan)
    assert "_slice" in partition_keys
    assert set(partition_keys) <= {"_slice", "customer_id"}


@pytest.mark.parametrize("name", ["promotion_winners", "staff_cumulative_sales"])
def test_date_range_filter_is_pushed_down_to_file_scan(spark, sample_dir, capsys, name):
    QUERIES[name](spark, sample_dir).explain("formatted")
    pushed_filters = re.findall(r"PushedFilters: (.*)", capsys.readouterr().out)
    assert pushed_filters
    assert all(
        "GreaterThanOrEqual(payment_date" in filters for filters in pushed_filters
    )
    assert all("LessThan(payment_date" in filters for filters in pushed_filters)


def test_occupancy_prunes_ticket_scan_to_key_columns(spark, sample_dir):
    plan = get_final_plan(QUERIES["flight_occupancy"](spark, sample_dir))
    assert "ReadSchema: struct<ticket_no:string,flight_id:bigint>" in plan


def test_window_without_skew_uses_one_scan_and_one_shuffle(spark, sample_dir):
    plan = get_final_plan(QUERIES["previous_payment"](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
