"""Pure-Python reference models that replay the change log sequentially, as a database would."""

from __future__ import annotations

from collections import defaultdict


def _is_valid_statement(statement, employees) -> bool:
    required_values = (
        statement.order_id,
        statement.emp_id,
        statement.salary,
        statement.effective_from,
    )
    return None not in required_values and statement.emp_id in employees


def _build_history_row(statement, emp_id, old_salary) -> tuple:
    return (
        statement.seq,
        emp_id,
        old_salary,
        statement.salary,
        statement.salary - old_salary,
        statement.logged_at,
    )


def audited_orders(
    statements, employees, stored=(), deletes=False
) -> tuple[list, list]:
    """Return the final orders and the audit trail."""
    orders = {order[0]: order for order in stored}
    history = []
    for stmt in sorted(statements):
        if (
            stmt.op == "insert"
            and _is_valid_statement(stmt, employees)
            and stmt.order_id not in orders
        ):
            employee_orders = [
                (effective_from, order_id, salary)
                for order_id, emp, salary, effective_from, _ in orders.values()
                if emp == stmt.emp_id
            ]
            history.append(
                _build_history_row(
                    stmt, stmt.emp_id, max(employee_orders)[2] if employee_orders else 0
                )
            )
            orders[stmt.order_id] = (
                stmt.order_id,
                stmt.emp_id,
                stmt.salary,
                stmt.effective_from,
                stmt.seq,
            )
        elif (
            stmt.op == "update" and stmt.salary is not None and stmt.order_id in orders
        ):
            _, emp_id, old_salary, effective_from, _ = orders[stmt.order_id]
            history.append(_build_history_row(stmt, emp_id, old_salary))
            orders[stmt.order_id] = (
                stmt.order_id,
                emp_id,
                stmt.salary,
                effective_from,
                stmt.seq,
            )
        elif stmt.op == "delete" and deletes:
            orders.pop(stmt.order_id, None)
    return list(orders.values()), history


def salary_dimension(statements, employees) -> tuple[list, list]:
    """Return the current and history rows of an SCD Type 4 dimension."""
    current, history = {}, []
    for stmt in sorted(statements):
        if stmt.op in ("insert", "update") and _is_valid_statement(stmt, employees):
            old_salary = current[stmt.emp_id][2] if stmt.emp_id in current else 0
            history.append(_build_history_row(stmt, stmt.emp_id, old_salary))
            current[stmt.emp_id] = (
                stmt.order_id,
                stmt.emp_id,
                stmt.salary,
                stmt.effective_from,
                stmt.seq,
            )
    return list(current.values()), history


def get_committed_changes(statements) -> list[tuple[int, int]]:
    """Return the `seq` and `commit_seq` of every committed change."""
    changes_by_txn = defaultdict(list)
    savepoints = {}
    closed_txns = set()
    committed = []
    for stmt in sorted(statements):
        savepoint = (stmt.txn_id, stmt.savepoint_name)
        if stmt.txn_id in closed_txns:
            continue
        if stmt.op == "commit":
            closed_txns.add(stmt.txn_id)
            committed += [(seq, stmt.seq) for seq in changes_by_txn[stmt.txn_id]]
        elif stmt.op == "savepoint":
            savepoints[savepoint] = stmt.seq
        elif stmt.op != "rollback_to":
            changes_by_txn[stmt.txn_id].append(stmt.seq)
        elif stmt.savepoint_name is None or savepoint not in savepoints:
            closed_txns.add(stmt.txn_id)
        else:
            changes_by_txn[stmt.txn_id] = [
                seq
                for seq in changes_by_txn[stmt.txn_id]
                if seq < savepoints[savepoint]
            ]
    return committed
