"""Tests for direct inserts, updates and deletes on the salary tables."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.operators.constraints import ConstraintViolation
from martwright.operators.intervals import max_over_covering_intervals
from martwright.plans.personnel import change_log, queries
from martwright.plans.personnel.salary_edits import (
    delete_orders,
    insert_orders,
    run_insert_calls,
    update_salaries,
)
from martwright.plans.personnel.salary_history import (
    HISTORY_REPORT_COLUMNS,
    AuditedOrders,
    DeletableOrders,
    SalaryDimension,
)
from martwright.sources.tables import SCHEMAS, read_table
from tests import row_models
from tests.support import assert_rows_equal, table

ORDERS_SCHEMA = "order_id int, emp_id int, salary int, effective_from date"
LOGGED_AT = datetime(2022, 1, 1, 9, 30)


@pytest.fixture
def employees(spark):
    return spark.range(3).toDF("emp_id")


def create_order_log_df(spark, *statements):
    """Build an order log from (op, order_id, emp_id, salary, year) tuples, with `seq` starting at 1."""
    rows = [
        (
            seq,
            LOGGED_AT,
            op,
            order_id,
            emp_id,
            salary and Decimal(salary),
            year and date(year, 1, 1),
        )
        for seq, (op, order_id, emp_id, salary, year) in enumerate(statements, start=1)
    ]
    return table(spark, SCHEMAS["salary_order_log"], rows)


def run_reference_model(spark, data_dir, new_statements_df, deletes):
    """Apply the change log, then `new_statements_df`; return the final orders and new history rows."""
    log_df = read_table(spark, data_dir, "hr_change_log")
    employee_ids = {row.emp_id for row in change_log.employees(log_df).collect()}
    initial_statements = change_log.get_salary_statements(log_df).collect()
    initial_orders, _ = row_models.audited_orders(
        initial_statements, employee_ids, deletes=deletes
    )
    return row_models.audited_orders(
        new_statements_df.collect(), employee_ids, initial_orders, deletes
    )


def test_update_by_employee_is_idempotent(spark, tmp_path, employees):
    job = SalaryDimension(str(tmp_path), employees)
    orders = [(1, 2, 500, date(2019, 1, 1)), (2, 99, 700, date(2020, 1, 1))]
    insert_orders(job, table(spark, ORDERS_SCHEMA, orders), "hires", LOGGED_AT)
    for _ in range(2):
        update_salaries(
            job, col("salary") - 40, col("emp_id") == 2, "cut/2022: 1_a", LOGGED_AT
        )
    assert_rows_equal(
        job.history.read().select("source", *HISTORY_REPORT_COLUMNS),
        [
            ("hires", 1, 2, 0, 500, 500, LOGGED_AT),
            ("cut/2022: 1_a", 1, 2, 500, 460, -40, LOGGED_AT),
        ],
    )
    assert_rows_equal(job.salaries.read().select("emp_id", "salary"), [(2, 460)])
    assert_rows_equal(
        job.quarantine.read().select("seq", "reason"), [(2, "unknown_employee")]
    )


def test_insert_after_delete_uses_latest_remaining_order(spark, tmp_path, employees):
    job = AuditedOrders(str(tmp_path), employees)
    orders = [(2, 1, 200, date(2020, 1, 1)), (1, 1, 100, date(2019, 1, 1))]
    insert_orders(job, table(spark, ORDERS_SCHEMA, orders), "first")
    delete_orders(job, col("order_id") == 2, "second")
    insert_orders(
        job, table(spark, ORDERS_SCHEMA, [(2, 1, 150, date(2021, 1, 1))]), "third"
    )
    history_df = job.history.read().filter(col("last_update").isNotNull())
    assert_rows_equal(
        history_df.select("salary_old", "salary_new"),
        [(0, 100), (100, 200), (100, 150)],
    )
    assert_rows_equal(
        job.salaries.read().select("order_id", "salary"), [(1, 100), (2, 150)]
    )


def test_edit_between_incremental_loads_skips_no_statements(spark, tmp_path, employees):
    job = SalaryDimension(str(tmp_path), employees)
    log_df = create_order_log_df(
        spark, *(("insert", n, n % 2, 100 * n, 2020) for n in range(1, 5))
    )
    job.catch_up(log_df.filter("seq <= 2"))
    update_salaries(job, lit(150), col("emp_id") == 1, "raise")
    job.catch_up(log_df)
    assert_rows_equal(
        job.flagged_history().select("salary_old", "salary_new", "is_current"),
        [
            (0, 100, False),
            (0, 200, False),
            (100, 150, False),
            (150, 300, True),
            (200, 400, True),
        ],
    )
    assert job.history.read().select("source", "seq").distinct().count() == 5


def test_partially_written_edit_blocks_other_writes_until_retried(
    spark, tmp_path, employees
):
    job = AuditedOrders(str(tmp_path), employees)
    orders = [(1, 1, 100, date(2019, 1, 1))]
    log_df = create_order_log_df(spark, ("update", 1, None, 120, None))
    with mock.patch.object(job.history, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        insert_orders(job, table(spark, ORDERS_SCHEMA, orders), "hire")
    with pytest.raises(ValueError, match="'hire' is half written"):
        job.catch_up(log_df)
    insert_orders(job, table(spark, ORDERS_SCHEMA, orders), "hire")
    job.catch_up(log_df)
    assert_rows_equal(
        job.history.read().select("salary_old", "salary_new"), [(0, 100), (100, 120)]
    )


def test_failed_strict_insert_writes_nothing_and_allows_later_writes(
    spark, tmp_path, employees
):
    inserts_df = create_order_log_df(
        spark,
        ("insert", 1, 1, 100, 2020),
        ("insert", 1, 2, 100, 2020),
        ("insert", 2, 9, 100, 2020),
        ("insert", 3, 1, None, 2020),
        ("insert", 4, 1, 90, 2010),
    )
    with pytest.raises(ConstraintViolation):
        run_insert_calls(
            AuditedOrders(str(tmp_path), employees, strict=True), inserts_df
        )
    assert not list(tmp_path.rglob("*.parquet"))
    job = AuditedOrders(str(tmp_path), employees)
    job.catch_up(create_order_log_df(spark, ("insert", 7, 1, 70, 2015)))
    assert_rows_equal(
        run_insert_calls(job, inserts_df, LOGGED_AT).select(
            "seq", "status", "salary_old", "last_update"
        ),
        [
            (1, "inserted", 70, LOGGED_AT),
            (2, "duplicate_order", None, None),
            (3, "unknown_employee", None, None),
            (4, "missing_value", None, None),
            (5, "inserted", 100, LOGGED_AT),
        ],
    )


def test_deleted_order_id_can_be_reused_for_another_employee(
    spark, tmp_path, employees
):
    log_df = create_order_log_df(
        spark,
        ("insert", 1, 1, 100, 2019),
        ("insert", 2, 1, 200, 2021),
        ("delete", 2, None, None, None),
        ("update", 2, None, 999, None),
        ("insert", 2, 2, 50, 2022),
        ("insert", 3, 1, 130, 2020),
        ("delete", 9, None, None, None),
    )
    job = DeletableOrders(str(tmp_path), employees)
    job.catch_up(log_df.filter("seq <= 2"))
    job.catch_up(log_df)
    old_salaries_df = job.history.read().select("seq", "salary_old")
    assert_rows_equal(old_salaries_df, [(1, 0), (2, 100), (5, 0), (6, 100)])
    assert_rows_equal(
        job.salaries.read().select("order_id", "emp_id"), [(1, 1), (2, 2), (3, 1)]
    )
    rejected_df = job.quarantine.read().select("seq", "reason")
    assert_rows_equal(rejected_df, [(4, "unknown_order"), (7, "unknown_order")])


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_logged_deletes_match_reference_model(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "messy_dir":
        request.getfixturevalue("tiny_slices")
    order_log_df = read_table(spark, data_dir, queries.ORDER_LOG)
    orders, history = run_reference_model(spark, data_dir, order_log_df, deletes=True)
    for _ in range(2):
        result_df = queries.salary_order_deletes(
            spark, data_dir, location=str(tmp_path)
        )
    assert_rows_equal(result_df.select(*HISTORY_REPORT_COLUMNS), history)
    assert_rows_equal(
        DeletableOrders(str(tmp_path), result_df).salaries.read().drop("source"), orders
    )


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_direct_inserts_match_reference_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    inserts_df = read_table(spark, data_dir, queries.ORDER_LOG).filter("op = 'insert'")
    _, history = run_reference_model(spark, data_dir, inserts_df, deletes=False)
    result_df = queries.salary_order_direct_insert(spark, data_dir)
    inserted_df = result_df.filter("status = 'inserted'").select(
        *HISTORY_REPORT_COLUMNS
    )
    assert_rows_equal(
        inserted_df, [(*row[:-1], datetime(2025, 1, 15, 9, 30)) for row in history]
    )
    assert_rows_equal(
        result_df.select("seq", "order_id"),
        inserts_df.select("seq", "order_id").collect(),
    )


def test_salary_floor_raise_updates_stored_dimension(spark, messy_dir, tmp_path):
    options = {"floor": Decimal(100), "location": str(tmp_path)}
    raises_df = queries.salary_floor_raise(spark, messy_dir, as_of=None, **options)
    (updated_at,) = {row.last_update for row in raises_df.collect()}
    assert abs(updated_at - datetime.now()).days < 2
    current_df = queries.salary_scd4_current(spark, messy_dir, location=str(tmp_path))
    assert current_df.agg(F.min("salary")).first()[0] == 100


def test_max_over_covering_intervals_matches_brute_force(spark):
    randrange = random.Random(1).randrange
    starts = [randrange(1, 300) for _ in range(80)]
    intervals = [
        (randrange(2), start, start + randrange(2 ** randrange(8)), randrange(999))
        for start in starts
    ]
    points = [(key, position) for key in range(2) for position in range(1, 400)]
    result_df = max_over_covering_intervals(
        table(spark, "k int, at bigint", points),
        table(spark, "k int, start bigint, end bigint, v int", intervals),
        *(["k"], "at", "v"),
    )
    values_by_point = {
        p: [v for k, start, end, v in intervals if k == p[0] and start <= p[1] < end]
        for p in points
    }
    assert_rows_equal(
        result_df,
        [(*point, max(values)) for point, values in values_by_point.items() if values],
    )
