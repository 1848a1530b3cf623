"""Dictionary tables for the names in personnel data, and the bridge tables that link them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit

from martwright.operators.constraints import (
    Constraint,
    ForeignKey,
    PrimaryKey,
    Unique,
    audit_constraints,
    assert_no_violations,
)
from martwright.operators.dictionaries import build_bridge_table, build_new_entries
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse

MAX_NAME_LENGTH = 50

# Maps each dictionary, named after its source field in the export, to its id column.
DICTIONARIES = {
    "position_title": "title_id",
    "department": "dep_id",
    "manager_name": "manager_id",
}
BRIDGES = {
    "title_department": ("position_title", "department"),
    "department_manager": ("department", "manager_name"),
}
LONG_NAMES = "names_too_long"

PROJECT_NAMES = "project_names"
PROJECT_NAMES_SCHEMA = "project_name string, name_id bigint, load_no int"


def build_dictionaries(warehouse: Warehouse, export: DataFrame) -> None:
    """Write the export's `DICTIONARIES` and `BRIDGES`, and raise on any key constraint violation.

    Ids are assigned in order of first appearance. Names over `MAX_NAME_LENGTH` are quarantined.
    """

    def write_dictionary(field: str) -> None:
        entries = build_new_entries(
            export.filter(_is_within_max_length(field)),
            field,
            DICTIONARIES[field],
            "line_id",
        )
        warehouse.replace(_table(field), entries)

    unpivoted = export.unpivot("line_id", list(DICTIONARIES), "field", "name")
    run_concurrently(
        warehouse.spark,
        *(partial(write_dictionary, field) for field in DICTIONARIES),
        partial(
            warehouse.replace,
            LONG_NAMES,
            unpivoted.filter(~_is_within_max_length("name")),
        ),
    )
    warehouse.replace_all(
        {
            name: build_bridge_table(
                export, warehouse.read(_table(left)), warehouse.read(_table(right))
            )
            for name, (left, right) in BRIDGES.items()
        }
    )
    assert_no_violations(
        audit_constraints(_build_constraints(), warehouse.read), "the dictionaries"
    )


def resolve_bridge_names(warehouse: Warehouse) -> DataFrame:
    """Return the id pairs from all bridge tables, joined to their dictionary names."""

    def resolve_bridge(name: str, left: str, right: str) -> DataFrame:
        return (
            warehouse.read(name)
            .toDF("left_id", "right_id")
            .join(warehouse.read(_table(left)).toDF("left_id", "left_name"), "left_id")
            .join(
                warehouse.read(_table(right)).toDF("right_id", "right_name"), "right_id"
            )
            .select(
                lit(name).alias("bridge"),
                "left_id",
                "right_id",
                "left_name",
                "right_name",
            )
        )

    return reduce(
        DataFrame.union,
        (resolve_bridge(name, *fields) for name, fields in BRIDGES.items()),
    )


def add_project_names(
    warehouse: Warehouse, statements: DataFrame, load_no: int
) -> DataFrame:
    """Append new project names to the stored dictionary. Existing ids never change."""
    if not warehouse.exists(PROJECT_NAMES):
        warehouse.create(PROJECT_NAMES, PROJECT_NAMES_SCHEMA)
    valid = statements.filter(_is_within_max_length("project_name"))
    new_entries = build_new_entries(
        valid, "project_name", "name_id", "seq", warehouse.read(PROJECT_NAMES)
    )
    return warehouse.append(PROJECT_NAMES, new_entries, {"load_no": load_no})


def check_project_names(warehouse: Warehouse) -> None:
    """Raise unless the ids and the names of the project dictionary are unique."""
    constraints = [
        PrimaryKey(PROJECT_NAMES, ["name_id"]),
        Unique(PROJECT_NAMES, ["project_name"]),
    ]
    assert_no_violations(
        audit_constraints(constraints, warehouse.read), "the project names"
    )


def _is_within_max_length(column: str) -> Column:
    return length(column) <= MAX_NAME_LENGTH


def _table(field: str) -> str:
    return f"{field}_dictionary"


def _build_constraints() -> list[Constraint]:
    constraints: list[Constraint] = []
    for field, id_column in DICTIONARIES.items():
        constraints += [
            PrimaryKey(_table(field), [id_column]),
            Unique(_table(field), [field]),
        ]
    for name, fields in BRIDGES.items():
        constraints.append(PrimaryKey(name, [DICTIONARIES[field] for field in fields]))
        constraints += [
            ForeignKey(f"{name}_{field}", name, [DICTIONARIES[field]], _table(field))
            for field in fields
        ]
    return constraints
