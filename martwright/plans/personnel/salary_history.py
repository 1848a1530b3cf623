"""Incremental batch jobs that maintain salary tables and their change history."""

from __future__ import annotations

from abc import abstractmethod
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from martwright.folders import materialized
from martwright.operators.constraints import (
    REASON_COLUMN,
    filter_valid_rows,
    refused,
    assert_no_violations,
)
from martwright.operators.history import (
    OLD_VALUE_COLUMN,
    with_remaining_value,
    with_replaced_value,
    with_superseded_value,
)
from martwright.operators.ranking import last_per_key
from martwright.plans.personnel import salaries
from martwright.session import run_concurrently
from martwright.sources.incremental import (
    DELETED,
    SOURCE,
    AppendTable,
    IncrementalJob,
    KeyedTable,
)

_ORDER_DDL = "order_id bigint, emp_id bigint, salary decimal(12,2), effective_from date"
SALARY_SCHEMA = f"{_ORDER_DDL}, last_seq bigint, {SOURCE} string"
QUARANTINE_SCHEMA = f"""
    {SOURCE} string, seq bigint, logged_at timestamp_ntz, op string, {_ORDER_DDL}, {REASON_COLUMN} string"""
HISTORY_SCHEMA = f"""
    {SOURCE} string, seq bigint, op string, order_id bigint, emp_id bigint,
    salary_old decimal(12,2), salary_new decimal(12,2), difference decimal(13,2),
    last_update timestamp_ntz"""
CHANGE_COLUMNS = ["salary_old", "salary_new", "difference", "last_update"]
HISTORY_REPORT_COLUMNS = ["seq", "emp_id", *CHANGE_COLUMNS]

_ORDER_ROLES = {
    "key": "order_id",
    "owner": "emp_id",
    "dated": "effective_from",
    "value": "salary",
}


class SalaryJob(IncrementalJob):
    """Maintains the `salaries`, `history` and `quarantine` tables under one location.

    With `strict`, a batch containing a rejected statement raises before any table is modified.
    History rows are keyed by `source` and `seq`. They use the statement's event time rather than
    processing time, so reruns are deterministic.
    """

    name: str
    key: tuple[str, ...]

    def __init__(
        self, location: str, employees: DataFrame, *, strict: bool = False
    ) -> None:
        self.spark = employees.sparkSession
        self.employees = employees
        self.strict = strict
        base_path = f"{location}/{self.name}"
        self.journal = f"{base_path}_journal"
        self.salaries = KeyedTable(self.spark, base_path, SALARY_SCHEMA, self.key)
        self.history = AppendTable(self.spark, f"{base_path}_history", HISTORY_SCHEMA)
        self.quarantine = AppendTable(
            self.spark, f"{base_path}_refused", QUARANTINE_SCHEMA
        )
        self.tables = [self.salaries, self.history, self.quarantine]

    def apply(self, statements: DataFrame, batch_id: int) -> None:
        affected_rows = self.salaries.touched_by(statements, self.key, batch_id)
        with (
            (
                materialized(affected_rows) if batch_id else nullcontext(affected_rows)
            ) as existing,
            materialized(self._judge(statements, existing)) as validated,
        ):
            if self.strict:
                assert_no_violations(refused(validated), "the salary statements")
            changes = filter_valid_rows(validated)
            is_delete = col("op") == "delete"
            latest = last_per_key(changes, self.key, ["seq"])
            latest = latest.withColumns({"last_seq": col("seq"), DELETED: is_delete})
            run_concurrently(
                self.spark,
                lambda: self._log(changes, existing, batch_id),
                lambda: self.salaries.merge(latest, batch_id),
                lambda: self.quarantine.append(refused(validated), batch_id),
            )

    def history_of(self, source: str) -> DataFrame:
        """Return the history rows produced by the given log or edit."""
        return self.history.read().filter(col(SOURCE) == source).drop(SOURCE)

    @abstractmethod
    def _judge(self, statements: DataFrame, existing: DataFrame) -> DataFrame:
        """Validate the statements, adding a rejection `reason` to the invalid ones."""

    @abstractmethod
    def _compared(
        self, changes: DataFrame, existing: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the changes with their baseline `old_value`."""

    def _log(self, changes: DataFrame, existing: DataFrame, batch_id: int) -> None:
        old = coalesce(OLD_VALUE_COLUMN, lit(0))
        new = col("salary")
        audit_columns = dict(
            zip(CHANGE_COLUMNS, [old, new, new - old, col("logged_at")], strict=True)
        )
        with self._compared(changes, existing) as with_old_value:
            upserts = with_old_value.filter(col("op") != "delete")
            self.history.append(upserts.withColumns(audit_columns), batch_id)


class AuditedOrders(SalaryJob):
    """Maintains all salary orders with an audit trail.

    An update is compared with its order's previous salary, an insert with the salary of the
    employee's latest order so far, and an employee's first order with 0.
    """

    name = "salary_orders"
    key = ("emp_id", "order_id")

    def _judge(self, statements: DataFrame, existing: DataFrame) -> DataFrame:
        return salaries.validate_statements(statements, self.employees, existing)

    def _compared(
        self, changes: DataFrame, existing: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        return nullcontext(with_superseded_value(changes, existing, **_ORDER_ROLES))


class DeletableOrders(AuditedOrders):
    """Maintains the same tables as `AuditedOrders`, with support for deletes.

    A delete leaves the history unchanged. Later inserts are compared with the latest remaining order.
    """

    def _judge(self, statements: DataFrame, existing: DataFrame) -> DataFrame:
        return salaries.validate_with_deletes(statements, self.employees, existing)

    def _compared(
        self, changes: DataFrame, existing: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        return with_remaining_value(changes, existing, **_ORDER_ROLES)


class SalaryDimension(SalaryJob):
    """Maintains an SCD Type 4 dimension: one current row per employee and a separate history table.

    The latest statement by `seq` wins, even if its effective date precedes that of the current row.
    """

    name = "current_salary"
    key = ("emp_id",)

    def flagged_history(self) -> DataFrame:
        """Return the history with an `is_current` flag marking the changes still in effect."""
        current = self.salaries.read().select(
            SOURCE, col("last_seq").alias("seq"), "last_seq"
        )
        joined = self.history.read().join(current, [SOURCE, "seq"], "left")
        return joined.select(
            *HISTORY_REPORT_COLUMNS, col("last_seq").isNotNull().alias("is_current")
        )

    def _judge(self, statements: DataFrame, existing: DataFrame) -> DataFrame:
        return salaries.validate_upserts(statements, self.employees)

    def _compared(
        self, changes: DataFrame, existing: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        return nullcontext(
            with_replaced_value(changes, existing, key="emp_id", value="salary")
        )
