"""Direct salary edits that bypass the change log but use the same validation and history.

Each edit runs as one `SalaryJob` batch, and its name becomes the `source` of the rows it logs. It
therefore neither consumes a log's `seq` values nor advances its offset. Edits are idempotent by
name. History rows are timestamped with `edit_time`, which defaults to the current time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, localtimestamp

from martwright.folders import materialized
from martwright.operators.constraints import REASON_COLUMN
from martwright.operators.windows import with_row_number
from martwright.plans.personnel.salaries import ORDER_COLUMNS
from martwright.plans.personnel.salary_history import CHANGE_COLUMNS, SalaryJob
from martwright.sources.incremental import DELETED, SOURCE

INSERT_CALLS = "insert calls"

_ORDER_SORT_COLUMNS = ["effective_from", "order_id", "emp_id", "salary"]


def insert_orders(
    job: SalaryJob, orders: DataFrame, edit_name: str, edit_time: datetime | None = None
) -> None:
    """Insert orders by effective date, earliest first."""
    _apply_edit(job, lambda _: orders, "insert", edit_name, edit_time)


def update_salaries(
    job: SalaryJob,
    new_salary: Column,
    condition: Column,
    edit_name: str,
    edit_time: datetime | None = None,
) -> None:
    """Update matching rows to `new_salary`, evaluated on the existing row, and log each change."""

    def build_updates(existing: DataFrame) -> DataFrame:
        return existing.filter(condition).withColumn("salary", new_salary)

    _apply_edit(job, build_updates, "update", edit_name, edit_time)


def delete_orders(job: SalaryJob, condition: Column, edit_name: str) -> None:
    """Delete the rows matching `condition`, leaving their history unchanged."""

    def write_batch(batch_id: int) -> None:
        to_delete = job.salaries.read(before=batch_id).filter(condition)
        job.salaries.merge(to_delete.withColumn(DELETED, lit(True)), batch_id)
        for table in (job.history, job.quarantine):
            table.append(table.read_folders([]), batch_id)

    job.write_once(edit_name, 0, write_batch)


def run_insert_calls(
    job: SalaryJob, calls: DataFrame, edit_time: datetime | None = None
) -> DataFrame:
    """Apply insert calls in `seq` order, skipping those processed in earlier runs.

    Returns all calls so far with their `status`: either `inserted`, along with the stored history
    row, or the rejection reason.
    """
    job.catch_up(_build_statements(job, calls, "insert", edit_time), INSERT_CALLS)
    rejects = job.quarantine.read().filter(col(SOURCE) == INSERT_CALLS)
    results = job.history_of(INSERT_CALLS).unionByName(
        rejects, allowMissingColumns=True
    )
    status = coalesce(REASON_COLUMN, lit("inserted")).alias("status")
    return results.select("seq", "order_id", "emp_id", status, *CHANGE_COLUMNS)


def _apply_edit(
    job: SalaryJob,
    build_orders: Callable[[DataFrame], DataFrame],
    op: str,
    edit_name: str,
    edit_time: datetime | None,
) -> None:
    """Apply the orders that `build_orders` derives from the table's pre-edit snapshot."""

    def write_batch(batch_id: int) -> None:
        orders = build_orders(job.salaries.read(before=batch_id)).select(*ORDER_COLUMNS)
        with materialized(orders) as materialized_orders:
            numbered = with_row_number(materialized_orders, _ORDER_SORT_COLUMNS, "seq")
            job.apply(
                _build_statements(job, numbered, op, edit_time).withColumn(
                    SOURCE, lit(edit_name)
                ),
                batch_id,
            )

    job.write_once(edit_name, 0, write_batch)


def _build_statements(
    job: SalaryJob, orders: DataFrame, op: str, edit_time: datetime | None
) -> DataFrame:
    logged_at = (
        lit(edit_time.isoformat()).cast("timestamp_ntz")
        if edit_time
        else localtimestamp()
    )
    statements = orders.withColumns({"logged_at": logged_at, "op": lit(op)})
    return statements.to(
        job.quarantine.read_folders([]).drop(SOURCE, REASON_COLUMN).schema
    )
