"""Split the personnel database's change log of unvalidated statements by target table.

Statements are ordered by `seq` only. Inserts and updates contain the full new row, while deletes
contain only the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.operators.transactions import CHANGE_OPS, CONTROL_OPS

PROJECT_COLUMNS = ["project_id", "project_name", "employees_id", "amount"]


def employees(log: DataFrame) -> DataFrame:
    """Return the `emp_id` of every employee record in the log."""
    return _filter_by_target_table(log, "employee").select("emp_id")


def grades(log: DataFrame) -> DataFrame:
    """Return the raw lookup of allowed grades, including nulls and duplicates."""
    return _filter_by_target_table(log, "grade_salary").select("grade")


def get_vacancies(log: DataFrame) -> DataFrame:
    """Return the published vacancies."""
    return _filter_by_target_table(log, "vacancy").select("pos_id", "create_date")


def get_salary_statements(log: DataFrame) -> DataFrame:
    """Return the statements that target the salary order table."""
    columns = [
        "seq",
        "logged_at",
        "op",
        "order_id",
        "emp_id",
        "salary",
        "effective_from",
    ]
    return _filter_by_target_table(log, "employee_salary").select(*columns)


def position_statements(log: DataFrame) -> DataFrame:
    """Return the statements that target the position table."""
    columns = ["seq", "op", "pos_id", "pos_title", "grade", "manager_pos_id"]
    return _filter_by_target_table(log, "position").select(*columns)


def get_project_transactions(log: DataFrame) -> DataFrame:
    """Return project changes with a non-null key, along with savepoints, rollbacks and commits."""
    op = col("op")
    is_change = (col("target_table") == "projects") & op.isin(*CHANGE_OPS)
    is_relevant = (is_change & col("project_id").isNotNull()) | op.isin(*CONTROL_OPS)
    statements = log.filter(col("txn_id").isNotNull() & is_relevant)
    return statements.select("seq", "txn_id", "op", "savepoint_name", *PROJECT_COLUMNS)


def _filter_by_target_table(log: DataFrame, table_name: str) -> DataFrame:
    return log.filter(col("target_table") == table_name)
