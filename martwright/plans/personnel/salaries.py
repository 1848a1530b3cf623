"""Statement validation and reports for the salary orders table.

An insert is accepted if the order is complete, references a known employee and has a new
`order_id`. An update changes only the salary of an existing order. Where deletes are allowed, a
delete removes an existing order and makes its `order_id` available for reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from martwright.operators.constraints import (
    REASON_COLUMN,
    Rule,
    first_violated_rule,
    required,
    with_rejection_reason,
)
from martwright.operators.history import BEFORE_BATCH
from martwright.operators.joins import lookup_join, with_group_totals, with_exists_flag
from martwright.operators.measures import PrecedingMax
from martwright.operators.ordering import desc
from martwright.operators.periods import aggregate_as_of_month_ends
from martwright.operators.ranking import top_n_per_key
from martwright.operators.windows import WindowDefinition, with_windows

ORDER_COLUMNS = ["order_id", "emp_id", "salary", "effective_from"]
EMPLOYEE_KNOWN = "employee_known"


def with_employee_known(statements: DataFrame, employees: DataFrame) -> DataFrame:
    """Flag whether each `emp_id` exists in `employees`, as required by `complete_order_rules`."""
    return with_exists_flag(statements, employees, ["emp_id"], EMPLOYEE_KNOWN)


def supported_op_rule(*extra_ops: str) -> Rule:
    """Return a rule that allows only inserts, updates and `extra_ops`."""
    return Rule("unsupported_op", col("op").isin("insert", "update", *extra_ops))


def complete_order_rules() -> list[Rule]:
    """Return rules that require all order columns and a known employee."""
    not_null_rules = [required(column, "missing_value") for column in ORDER_COLUMNS]
    return [*not_null_rules, Rule("unknown_employee", col(EMPLOYEE_KNOWN))]


def validate_statements(
    statements: DataFrame, employees: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Add a rejection `reason` to each invalid statement, given the `existing` orders.

    Validity depends only on the first valid insert of the statement's order. That is an aggregate,
    so no row-by-row replay is needed. Accepted updates inherit their order's employee and date.
    """
    flagged = with_employee_known(statements, employees)
    inserts = flagged.filter(_is_valid_insert()).select("seq", *ORDER_COLUMNS)
    if existing is not None:
        inserts = inserts.unionByName(_as_pre_batch_statements(existing))
    origins = inserts.groupBy("order_id").agg(F.min(_origin_struct()).alias("origin"))
    return _validate_against_origin(
        lookup_join(flagged, origins, ["order_id"]), statements, supported_op_rule()
    )


def validate_with_deletes(
    statements: DataFrame, employees: DataFrame, existing: DataFrame
) -> DataFrame:
    """Like `validate_statements`, but also accept deletes of existing orders.

    An order never exists after a delete, so deletes split the statements for an `order_id` into
    segments, each validated as if the id were new.
    """
    events = statements.unionByName(
        _as_pre_batch_statements(existing), allowMissingColumns=True
    )
    segmented = with_windows(
        events.withColumn("delete_seq", when(col("op") == "delete", col("seq"))),
        WindowDefinition(["order_id"], ["seq"], stretch=PrecedingMax("delete_seq")),
    )
    is_existing = col("seq") == BEFORE_BATCH
    origin = F.min(when(is_existing | _is_valid_insert(), _origin_struct())).alias(
        "origin"
    )
    flagged = with_employee_known(segmented, employees)
    with_origin = with_group_totals(flagged, ["order_id", "stretch"], origin).filter(
        ~is_existing
    )
    return _validate_against_origin(
        with_origin, statements, supported_op_rule("delete")
    )


def validate_upserts(statements: DataFrame, employees: DataFrame) -> DataFrame:
    """Add a rejection `reason` for a table that upserts complete orders, one row per employee."""
    flagged = with_employee_known(statements, employees)
    return with_rejection_reason(
        flagged, [supported_op_rule(), *complete_order_rules()]
    ).drop(EMPLOYEE_KNOWN)


def compute_final_orders(statements: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the result of applying the statements to an empty table, in a single aggregation."""
    is_update = (col("op") == "update") & col("salary").isNotNull()
    first_insert = F.min(when(_is_valid_insert(), struct("seq", *ORDER_COLUMNS[1:])))
    last_update = F.max(when(is_update, struct("seq", "salary")))
    insert = col("first_insert")
    update = col("last_update")
    salary = when(update["seq"] > insert["seq"], update["salary"]).otherwise(
        insert["salary"]
    )
    return (
        with_employee_known(statements, employees)
        .groupBy("order_id")
        .agg(first_insert.alias("first_insert"), last_update.alias("last_update"))
        .filter(insert.isNotNull())
        .select("order_id", insert["emp_id"], salary, insert["effective_from"])
        .toDF(*ORDER_COLUMNS)
    )


def get_current_salaries(orders: DataFrame) -> DataFrame:
    """Return each employee's latest order and previous salary."""
    return _get_latest_two_orders(orders).select(
        "emp_id", "newest.*", col("second.salary").alias("previous_salary")
    )


def with_latest_other_order(orders: DataFrame) -> DataFrame:
    """Join each order to the employee's latest other order, always one of their latest two."""
    is_latest = col("order_id") == col("newest.order_id")
    other_order = when(is_latest, col("second")).otherwise(col("newest"))
    return lookup_join(orders, _get_latest_two_orders(orders), ["emp_id"]).select(
        "order_id",
        "emp_id",
        "salary",
        other_order["order_id"].alias("other_order_id"),
        other_order["salary"].alias("other_salary"),
    )


def compute_monthly_payroll(orders: DataFrame) -> DataFrame:
    """Sum the salaries in effect at every month end. An order applies until it is superseded."""
    totals = aggregate_as_of_month_ends(
        orders, "emp_id", "effective_from", "order_id", "salary"
    )
    return totals.select(
        "month_end",
        col("owners").alias("employee_count"),
        col("total").cast("decimal(32,2)").alias("payroll"),
    )


def _validate_against_origin(
    with_origin: DataFrame, statements: DataFrame, op_rule: Rule
) -> DataFrame:
    """Validate statements against their order's `origin`: the insert that created it, if any."""
    origin = col("origin")
    seq = col("seq")
    op = col("op")
    insert_rules = [
        *complete_order_rules(),
        Rule("duplicate_order", origin["seq"].eqNullSafe(seq)),
    ]
    change_rules = [
        required("order_id", "missing_value"),
        Rule("missing_value", col("salary").isNotNull() | (op == "delete")),
        required("origin", "unknown_order"),
        Rule("unknown_order", origin["seq"] < seq),
    ]
    reason_by_op = when(op == "insert", first_violated_rule(insert_rules)).otherwise(
        first_violated_rule(change_rules)
    )
    inherited_columns = {
        column: when(col(REASON_COLUMN).isNull(), origin[column]).otherwise(col(column))
        for column in ("emp_id", "effective_from")
    }
    validated = with_origin.withColumn(
        REASON_COLUMN, coalesce(first_violated_rule([op_rule]), reason_by_op)
    )
    return validated.withColumns(inherited_columns).select(
        *statements.columns, REASON_COLUMN
    )


def _as_pre_batch_statements(existing: DataFrame) -> DataFrame:
    return existing.select(lit(BEFORE_BATCH).alias("seq"), *ORDER_COLUMNS)


def _origin_struct() -> Column:
    return struct("seq", "emp_id", "effective_from")


def _is_valid_insert() -> Column:
    return (col("op") == "insert") & first_violated_rule(
        complete_order_rules()
    ).isNull()


def _get_latest_two_orders(orders: DataFrame) -> DataFrame:
    ranked = top_n_per_key(
        orders, ["emp_id"], [desc("effective_from"), desc("order_id")], 2
    )
    order_struct = struct("order_id", "salary", "effective_from")
    return ranked.groupBy("emp_id").agg(
        F.max(when(col("place") == 1, order_struct)).alias("newest"),
        F.max(when(col("place") == 2, order_struct)).alias("second"),
    )
