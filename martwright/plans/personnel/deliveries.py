"""Merge successive personnel exports into the normalized tables and audit them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    col,
    collect_set,
    explode,
    length,
    lit,
    struct,
    when,
)

from martwright.folders import materialize, materialized
from martwright.operators.constraints import filter_valid_rows, refused
from martwright.plans.personnel.export import address_parts, name_parts, parse_lines
from martwright.plans.personnel.normalization import (
    ACCEPTED,
    ALL_KEYED,
    KEY_MAP,
    REJECTED,
    PersonnelTables,
    invalidate_all_keyed,
)
from martwright.sources.warehouse import Warehouse

# Maximum lengths in the normalized schema. Key order must match the order of each field's parts.
ADDRESS_MAX_LENGTHS = {"city": 50, "building_no": 10, "street": 100}
NAME_MAX_LENGTHS = {"first_name": 250, "last_name": 250}
FIELD_MAX_LENGTHS = {"department": 100, "position_title": 100, "email": 100}

_HISTORY_RULE = "history_employee"


def merge_export(warehouse: Warehouse, export: DataFrame, delivery_no: int) -> None:
    """Merge a full export into the tables written by this or an earlier session.

    Rows are never deleted and ids never change. Each step overwrites its table with a state that
    includes the previous one, so the merge is idempotent and safe to retry after an interruption.
    If the previous merge completed, only the lines added by this delivery are scanned for new keys.
    """
    added_in = (
        delivery_no
        if warehouse.exists(ALL_KEYED) and warehouse.exists(KEY_MAP)
        else None
    )
    invalidate_all_keyed(warehouse)
    delivery_col = lit(delivery_no)
    lines = parse_lines(
        export.withColumns({"delivery_no": delivery_col, "added_in": delivery_col})
    )
    with materialized(lines) as validated:
        valid, rejected = filter_valid_rows(validated), refused(validated)
        if warehouse.exists(ACCEPTED):
            valid = warehouse.read(ACCEPTED).unionByName(valid)
        if warehouse.exists(REJECTED):
            rejected = (
                warehouse.read(REJECTED)
                .filter(col("delivery_no") != delivery_col)
                .unionByName(rejected)
            )
        warehouse.replace_all({ACCEPTED: _deduplicate_lines(valid), REJECTED: rejected})
    existing_keys = warehouse.read(KEY_MAP) if warehouse.exists(KEY_MAP) else None
    PersonnelTables(warehouse).build_all(existing_keys, added_in)
    warehouse.create(ALL_KEYED, "delivery_no int")


def find_schema_violations(exports: DataFrame) -> DataFrame:
    """Return `delivery_no`, `rule_name` and `bad_value` for violations of the normalized schema.

    Only accepted lines are checked. A violation is either a value over its length limit or an email
    that is missing from a delivery but present in an earlier one, and so is still referenced by
    the salary history.
    """
    length_checks = [
        (col(name), name, limit) for name, limit in FIELD_MAX_LENGTHS.items()
    ]
    for split_field, limits, fields in [
        (address_parts, ADDRESS_MAX_LENGTHS, ["home_address", "department_address"]),
        (name_parts, NAME_MAX_LENGTHS, ["employee_name", "manager_name"]),
    ]:
        for field in fields:
            length_checks += zip(
                split_field(field), limits, limits.values(), strict=True
            )
    too_long = [
        when(length(v) > limit, array(lit(rule), v)) for v, rule, limit in length_checks
    ]
    rule_values = array_compact(array(*too_long, array(lit(_HISTORY_RULE), "email")))
    candidates = materialize(
        filter_valid_rows(parse_lines(exports))
        .select("delivery_no", explode(rule_values).alias("fact"))
        .selectExpr("delivery_no", "fact[0] AS rule_name", "fact[1] AS bad_value")
        .distinct()
    )
    is_history_rule = col("rule_name") == _HISTORY_RULE
    return candidates.filter(~is_history_rule).unionByName(
        _find_removed_values(candidates.filter(is_history_rule))
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, keeping the earliest `added_in` and latest `(delivery_no, line_id)`."""
    order_cols = ["delivery_no", "line_id"]
    content_cols = lines.drop(*order_cols, "added_in").columns
    last_seen = F.max(struct(*order_cols)).alias("last")
    first_seen = F.min("added_in").alias("added_in")
    return (
        lines.groupBy(content_cols)
        .agg(last_seen, first_seen)
        .select("*", "last.*")
        .select(lines.columns)
    )


def _find_removed_values(occurrences: DataFrame) -> DataFrame:
    """For each value, return the deliveries it is missing from after its first appearance."""
    delivery_numbers = collect_set("delivery_no")
    deliveries_by_value = occurrences.groupBy("rule_name", "bad_value").agg(
        delivery_numbers.alias("own")
    )
    missing_delivery = explode(array_except("every", "own"))
    return (
        deliveries_by_value.withColumn(
            "every", occurrences.select(delivery_numbers).scalar()
        )
        .withColumn("delivery_no", missing_delivery)
        .filter(col("delivery_no") > array_min("own"))
        .select(occurrences.columns)
    )
