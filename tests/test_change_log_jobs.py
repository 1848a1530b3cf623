"""Tests that change log jobs match a row-by-row replay, regardless of batching or failures."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import col

from martwright.plans.personnel import change_log, names, sql
from martwright.plans.personnel.positions import PositionTable
from martwright.plans.personnel.projects import CommittedChanges, rebuild_projects
from martwright.plans.personnel.salary_history import (
    HISTORY_REPORT_COLUMNS,
    AuditedOrders,
    SalaryDimension,
)
from martwright.registry import QUERIES
from martwright.sources.tables import SCHEMAS, read_table
from tests import row_models
from tests.support import assert_matches_sql, assert_rows_equal, table


@pytest.fixture
def log(spark, messy_dir):
    return read_table(spark, messy_dir, "hr_change_log")


def create_change_log_df(spark, *statements):
    logged_at = datetime(2020, 1, 1)
    rows = [
        {"seq": seq, "logged_at": logged_at, **row}
        for seq, row in enumerate(statements)
    ]
    return table(spark, SCHEMAS["hr_change_log"], rows)


def filter_up_to_seq(statements_df, max_seq):
    return statements_df.filter(col("seq") <= max_seq)


def catch_up_after_failure(job, statements_df, failing_table):
    """Apply one batch, fail while writing the second, then run twice on the full log."""
    job.catch_up(filter_up_to_seq(statements_df, 2000))
    with mock.patch.object(failing_table, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        job.catch_up(filter_up_to_seq(statements_df, 5000))
    job.catch_up(statements_df)
    job.catch_up(statements_df)
    assert [len(output_table.batches()) for output_table in job.tables] == [3] * len(
        job.tables
    )


@pytest.mark.parametrize(
    ("kind", "model"),
    [
        (AuditedOrders, row_models.audited_orders),
        (SalaryDimension, row_models.salary_dimension),
    ],
)
def test_salary_jobs_match_reference_model_after_failure(
    log, tmp_path, tiny_slices, kind, model
):
    statements_df = change_log.get_salary_statements(log)
    employees_df = change_log.employees(log)
    job = kind(str(tmp_path), employees_df)
    catch_up_after_failure(job, statements_df, job.history)
    rows = statements_df.collect()
    expected_salaries, expected_history = model(
        rows, {row.emp_id for row in employees_df.collect()}
    )
    assert_rows_equal(job.salaries.read().drop("source"), expected_salaries)
    assert_rows_equal(
        job.history.read().select(*HISTORY_REPORT_COLUMNS), expected_history
    )
    rejected_seqs = {row.seq for row in rows} - {row[0] for row in expected_history}
    assert_rows_equal(
        job.quarantine.read().select("seq"), [(seq,) for seq in rejected_seqs]
    )


def test_committed_changes_match_reference_model_after_failure(
    spark, log, tmp_path, tiny_slices
):
    statements_df = change_log.get_project_transactions(log)
    job = CommittedChanges(spark, str(tmp_path))
    catch_up_after_failure(job, statements_df, job.released)
    expected = row_models.get_committed_changes(statements_df.collect())
    assert len(expected) > 20
    assert_rows_equal(job.released.read().select("seq", "commit_seq"), expected)
    early_batches_df = job.released.read(before=2).select("seq", "commit_seq")
    assert_rows_equal(
        early_batches_df, [change for change in expected if change[1] <= 5000]
    )


def test_position_table_matches_sql_after_failure(log, messy_dir, tmp_path):
    job = PositionTable(str(tmp_path), change_log.grades(log))
    catch_up_after_failure(job, change_log.position_statements(log), job.quarantine)
    assert_matches_sql(job.positions.read(), sql.POSITION_TABLE_MERGE, messy_dir)
    reasons = {row.reason for row in job.quarantine.read().collect()}
    assert reasons == {"null_key", "unknown_grade", "unsupported_op"}


def test_backdated_order_is_compared_with_latest_effective_order(spark, tmp_path):
    def build_statement(op, order_id, salary, year):
        order = {"order_id": order_id, "emp_id": 1, "effective_from": date(year, 1, 1)}
        return {
            "target_table": "employee_salary",
            "op": op,
            "salary": Decimal(salary),
            **order,
        }

    log_df = create_change_log_df(
        spark,
        {"target_table": "employee", "op": "insert", "emp_id": 1},
        build_statement("insert", 1, 300, 2020),
        build_statement("update", 1, 280, 1990),
        build_statement("insert", 2, 100, 2010),
        build_statement("update", 2, 110, 2030),
        build_statement("insert", 3, 400, 2021),
    )
    job = AuditedOrders(str(tmp_path), change_log.employees(log_df), strict=True)
    job.catch_up(change_log.get_salary_statements(log_df))
    assert_rows_equal(
        job.history.read().select("seq", "salary_old", "difference"),
        [(1, 0, 300), (2, 300, -20), (3, 280, -180), (4, 100, 10), (5, 280, 120)],
    )


def test_rolled_back_delete_keeps_project(spark, warehouse):
    project = {"target_table": "projects", "txn_id": 1, "project_id": 5}
    savepoint = {"txn_id": 1, "savepoint_name": "kept"}
    log_df = create_change_log_df(
        spark,
        {"op": "insert", **project},
        {"op": "savepoint", **savepoint},
        {"op": "delete", **project},
        {"op": "rollback_to", **savepoint},
        {"op": "commit", "txn_id": 1},
        {"op": "delete", **project},
    )
    rebuild_projects(warehouse, change_log.get_project_transactions(log_df))
    assert_rows_equal(
        warehouse.read("projects").select("project_id", "last_seq"), [(5, 0)]
    )


def test_transaction_with_only_begin_is_open(spark, tmp_path):
    log_df = create_change_log_df(
        spark, {"op": "begin", "txn_id": 1}, {"op": "commit", "txn_id": 2}
    )
    log_df.write.parquet(str(tmp_path / "hr_change_log.parquet"))
    outcomes_df = QUERIES["transaction_outcomes"](spark, str(tmp_path))
    assert_rows_equal(outcomes_df, [(1, "open", 0, 0), (2, "committed", 0, 0)])


def test_project_name_load_is_idempotent(spark, warehouse):
    first_df, second_df = (
        create_change_log_df(spark, *({"project_name": name} for name in project_names))
        for project_names in ("bab", "cab")
    )
    for load_no, load_df in enumerate([first_df, second_df, second_df], start=1):
        lookup_df = names.add_project_names(warehouse, load_df, load_no)
    assert_rows_equal(lookup_df, [("b", 1, 1), ("a", 2, 1), ("c", 3, 2)])


@pytest.mark.parametrize(
    "period",
    [
        {"start": None},
        {"end": None},
        {"start": date(2020, 1, 2), "end": date(2020, 1, 1)},
    ],
)
def test_vacancy_count_rejects_invalid_period(spark, messy_dir, period):
    with pytest.raises(ValueError, match="period"):
        QUERIES["vacancy_count"](spark, messy_dir, **period)
