"""Grade validation, incremental merges and hierarchy resolution for the position table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from martwright.folders import materialize
from martwright.operators.constraints import (
    REASON_COLUMN,
    Rule,
    filter_valid_rows,
    refused,
    assert_no_violations,
    required,
    with_rejection_reason,
)
from martwright.operators.graphs import resolve_roots
from martwright.operators.joins import not_in, with_exists_flag
from martwright.operators.ranking import last_per_key
from martwright.operators.transactions import CHANGE_OPS
from martwright.session import run_concurrently
from martwright.sources.incremental import (
    DELETED,
    AppendTable,
    IncrementalJob,
    KeyedTable,
)
from martwright.sources.warehouse import Warehouse

_POSITION_DDL = "pos_id bigint, pos_title string, grade int, manager_pos_id bigint"
POSITION_SCHEMA = f"{_POSITION_DDL}, last_seq bigint"
QUARANTINE_SCHEMA = f"seq bigint, op string, {_POSITION_DDL}, {REASON_COLUMN} string"
VALIDATION_SCHEMA = f"seq bigint, op string, {_POSITION_DDL}, verdict string"
VALIDATION_REPORT_COLUMNS = ["seq", "pos_id", "grade", "verdict"]


def validate_grades(statements: DataFrame, grades: DataFrame) -> DataFrame:
    """Add a `verdict` to each insert and update: `rejected` if its grade is not in the lookup.

    A null grade always passes, and a null in the lookup matches nothing. `statements` may be a
    streaming DataFrame.
    """
    flagged = _with_grade_allowed(statements.filter(_is_upsert()), grades)
    status = when(col("grade_allowed"), "accepted").otherwise("rejected")
    return flagged.select(*statements.columns, status.alias("verdict"))


def store_validation_results(
    warehouse: Warehouse, results: DataFrame, strict: bool = False
) -> DataFrame:
    """Write statements partitioned by `verdict`. If `strict`, raise on rejections before writing."""
    if strict:
        assert_no_violations(
            results.filter(col("verdict") == "rejected"), "the position grades"
        )
    return warehouse.replace("position_statements", results, partition_by=["verdict"])


def evaluate_grade_not_in(statements: DataFrame, grades: DataFrame) -> DataFrame:
    """Evaluate `grade NOT IN lookup` using SQL semantics, with and without the lookup's nulls.

    A single null in the lookup turns every true result into unknown, so a check written that way
    accepts every row. The two output columns show where that happens.
    """
    distinct_grades = materialize(grades.distinct())
    return with_exists_flag(
        statements.filter(_is_upsert()), distinct_grades, ["grade"], "present"
    ).select(
        "seq",
        "grade",
        not_in(distinct_grades, "grade", "present").alias("absent_raw"),
        not_in(distinct_grades.dropna(), "grade", "present").alias("absent_clean"),
    )


def get_latest_positions(statements: DataFrame) -> DataFrame:
    """Return the latest state of each non-deleted position, without validating grades."""
    latest = last_per_key(
        statements.filter(col("pos_id").isNotNull()), ["pos_id"], ["seq"]
    )
    return latest.filter(col("op") != "delete").drop("seq", "op")


def resolve_hierarchy(positions: DataFrame) -> DataFrame:
    """Return each position's root and depth in the reporting hierarchy, or flag it as `cyclic`."""
    return resolve_roots(positions, "pos_id", "manager_pos_id").select(
        "pos_id",
        col("root").alias("top_pos_id"),
        col("depth").cast("int"),
        col("root").isNull().alias("cyclic"),
    )


class PositionTable(IncrementalJob):
    """Merges changes into `positions` and routes null keys and unknown grades to `quarantine`.

    Inserts and updates are both full-row upserts, so only each position's last accepted statement
    in a batch is applied.
    """

    def __init__(self, location: str, grades: DataFrame) -> None:
        self.spark = grades.sparkSession
        self.grades = grades
        folder = f"{location}/positions"
        self.journal = f"{folder}_journal"
        self.positions = KeyedTable(self.spark, folder, POSITION_SCHEMA, ["pos_id"])
        self.quarantine = AppendTable(
            self.spark, f"{folder}_refused", QUARANTINE_SCHEMA
        )
        self.tables = [self.positions, self.quarantine]

    def apply(self, statements: DataFrame, batch_id: int) -> None:
        rules = [
            Rule("unsupported_op", col("op").isin(*CHANGE_OPS)),
            required("pos_id", "null_key"),
            Rule("unknown_grade", col("grade_allowed") | ~_is_upsert()),
        ]
        validated = with_rejection_reason(
            _with_grade_allowed(statements, self.grades), rules
        )
        changes = last_per_key(
            filter_valid_rows(validated), ["pos_id"], ["seq"]
        ).withColumns({"last_seq": col("seq"), DELETED: ~_is_upsert()})
        run_concurrently(
            self.spark,
            lambda: self.positions.merge(changes, batch_id),
            lambda: self.quarantine.append(refused(validated), batch_id),
        )


def _is_upsert() -> Column:
    return col("op").isin("insert", "update")


def _with_grade_allowed(statements: DataFrame, grades: DataFrame) -> DataFrame:
    flagged = with_exists_flag(statements, grades, ["grade"], "grade_allowed")
    return flagged.withColumn(
        "grade_allowed", col("grade_allowed") | col("grade").isNull()
    )
