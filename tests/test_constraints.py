"""Tests for declared constraints and for strict mode, which fails a job before it writes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, xxhash64

from martwright.folders import materialize
from martwright.operators.constraints import (
    ConstraintViolation,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Rule,
    Unique,
    audit_constraints,
    max_length,
    required,
    find_rule_violations,
    with_rejection_reason,
)
from martwright.operators.profiling import profile_functional_dependencies
from martwright.registry import QUERIES
from tests.support import assert_rows_equal, get_final_plan, table

QUERY_OPTIONS = {name: query.__kwdefaults__ or {} for name, query in QUERIES.items()}
STRICT_MODE_QUERIES = [
    name for name, options in QUERY_OPTIONS.items() if "strict" in options
]
# This query writes the change log's orders first; strict mode covers only subsequent inserts.
STRICT_MODE_QUERIES.remove("salary_order_direct_insert")


def test_null_passes_all_rules_except_required(spark):
    df = table(
        spark,
        "id int, s string, n int",
        [(1, None, None), (2, "😀😀", 1), (3, "abc", 0)],
    )
    rules = [required("s"), max_length("s", 2), Rule("positive", col("n") > 0)]
    violations = [(1, "s_required"), (3, "s_length"), (3, "positive")]
    assert_rows_equal(find_rule_violations(df, rules, ["id"]), violations)
    assert_rows_equal(
        with_rejection_reason(df, rules).select("id", "reason"),
        [*violations[:2], (2, None)],
    )


def test_audit_reports_violations_for_each_constraint_type(spark):
    child_rows = [(1, 1), (1, 1), (2, None), (2, None), (3, 4)]
    tables = {
        "child": table(spark, "a int, b int", child_rows),
        "parent": table(spark, "x int, y int", [(1, 1), (1, 1), (3, None)]),
    }
    constraints = [
        NotNull("child", ["a", "b"]),
        Unique("child", ["a", "b"]),
        PrimaryKey("child", ["a", "b"]),
        ForeignKey("to_parent", "child", ["a", "b"], "parent", ["x", "y"]),
    ]
    assert_rows_equal(
        audit_constraints(constraints, tables.get),
        [
            ("child_required", "b", 2),
            ("child_unique", "1/1", 2),
            ("child_key", "1/1", 2),
            ("child_key", "2", 2),
            ("to_parent", "3/4", 1),
        ],
    )


def test_key_audit_scans_each_table_once(spark):
    staff_rows = [(1, None, 1), (2, 1, 7), (2, 9, 7), (None, 9, None), (None, 2, 9)]
    tables = {
        "staff": materialize(
            table(spark, "id bigint, boss int, mentor bigint", staff_rows)
        ),
        "desk": materialize(table(spark, "owner bigint", [(None,), (1,), (9,)])),
        "unused": materialize(table(spark, "owner bigint", [])),
    }
    constraints = [
        PrimaryKey("staff", ["id"]),
        Unique("staff", ["mentor"]),
        ForeignKey("boss", "staff", ["boss"], "staff", ["id"]),
        ForeignKey("mentor", "staff", ["mentor"], "staff", ["id"]),
        ForeignKey("owner", "desk", ["owner"], "staff", ["id"]),
        ForeignKey("to_nothing", "desk", ["owner"], "unused"),
    ]
    violations_df = audit_constraints(constraints, tables.get)
    assert_rows_equal(
        violations_df,
        [
            *[("staff_key", "2", 2), ("staff_key", "", 2), ("staff_unique", "7", 2)],
            *[
                ("boss", "9", 2),
                ("mentor", "7", 2),
                ("mentor", "9", 1),
                ("owner", "9", 1),
            ],
            *[("to_nothing", "1", 1), ("to_nothing", "9", 1)],
        ],
    )
    assert get_final_plan(violations_df).count("FileScan") == len(tables)


def test_null_foreign_key_does_not_violate_referenced_primary_key(spark):
    staff_df = table(spark, "id int, boss int", [(1, None), (2, 1), (3, 1)])
    constraints = [
        PrimaryKey("staff", ["id"]),
        ForeignKey("boss", "staff", ["boss"], "staff", ["id"]),
    ]
    assert_rows_equal(audit_constraints(constraints, {"staff": staff_df}.get), [])


@pytest.mark.parametrize("name", STRICT_MODE_QUERIES)
def test_strict_mode_raises_before_writing(spark, messy_dir, tmp_path, name):
    options = {"location": str(tmp_path)} if "location" in QUERY_OPTIONS[name] else {}
    with pytest.raises(ConstraintViolation):
        QUERIES[name](spark, messy_dir, strict=True, **options)
    assert not list(tmp_path.rglob("*.parquet"))


def test_strict_mode_passes_without_violations(spark, empty_dir):
    assert QUERIES["check_film_rules"](spark, empty_dir, strict=True).isEmpty()


def test_functional_dependency_profiling_handles_hash_collisions(spark):
    # Synthetic data: the second title is crafted to collide with the first one's 64-bit hash.
    titles = [("a", "Project Manager1"), ("a", "tyvbfvnpuOnP05;8")]
    df = table(spark, "k string, title string", titles)
    assert df.select(xxhash64("title")).distinct().count() == 1
    profile_df = profile_functional_dependencies(df, ["k", "title"])
    assert_rows_equal(
        profile_df, [("k", "title", 1, 1, False), ("title", "k", 2, 0, True)]
    )
