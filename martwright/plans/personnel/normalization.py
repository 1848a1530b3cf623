"""Normalize the personnel export into eight tables in third normal form.

An employee is identified by email, and their latest line provides the current name, home address,
position and manager. A position is identified by title, department and address. Surrogate keys for
all tables are assigned in one step, in natural key order, and stored in a single key map. The eight
tables are derived from that map and the accepted lines, so the output is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    inline,
    lit,
    shiftleft,
    stack,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from martwright.folders import materialize, materialized
from martwright.operators.changes import conform
from martwright.operators.constraints import (
    ForeignKey,
    NotNull,
    PrimaryKey,
    audit_constraints,
    assert_no_violations,
)
from martwright.operators.joins import lookup_join
from martwright.operators.measures import Lead, Lag, RowNumber
from martwright.operators.periods import collapse_periods
from martwright.operators.ranking import last_per_key
from martwright.operators.windows import WindowDefinition, with_windows
from martwright.plans.personnel.export import address_parts, name_parts, parse_lines
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse

ACCEPTED = "export_lines"
REJECTED = "rejected"
KEY_MAP = "surrogate_keys"
# Empty marker table created by a completed merge. Exists only while all accepted lines have ids.
ALL_KEYED = "all_lines_keyed"
NATURAL_KEY_SCHEMA = """
    table_name string, email string, manager_name string, position_title string, department string,
    address string, effective_date date, salary decimal(12,2)"""
POST = ["position_title", "department", "department_address"]

_PERSONAL = ["employee_name", "dob", "home_address"]

TABLES = [
    "address_home",
    "address_dep",
    "department",
    "position",
    "person",
    "employee",
    "duration",
    "employee_salary",
]

# Tables with their own surrogate keys, with each natural key column mapped to its source column.
# Salary orders are numbered in line order.
KEYED_TABLES = {
    "address_home": {"address": "home_address"},
    "address_dep": {"address": "department_address"},
    "department": {"department": "department"},
    "position": {
        "position_title": "position_title",
        "department": "department",
        "address": "department_address",
    },
    "person": {"email": "email"},
    "employee_salary": {
        "email": "email",
        "effective_date": "start_date",
        "salary": "salary_amount",
        "line_id": "line_id",
    },
}

CONSTRAINTS = [
    PrimaryKey("address_home", ["address_id"]),
    NotNull("address_home", ["city", "building_no", "street"]),
    PrimaryKey("address_dep", ["address_id"]),
    NotNull("address_dep", ["city", "building_no", "street"]),
    PrimaryKey("department", ["dep_id"]),
    NotNull("department", ["department"]),
    PrimaryKey("position", ["position_id"]),
    ForeignKey("position_department", "position", ["dep_id"], "department"),
    ForeignKey("position_address", "position", ["address_id"], "address_dep"),
    PrimaryKey("person", ["person_id"]),
    NotNull("person", ["first_name", "last_name"]),
    ForeignKey("person_address", "person", ["address_id"], "address_home"),
    PrimaryKey("employee", ["emp_id"]),
    NotNull("employee", ["person_id", "position_id"]),
    ForeignKey("employee_person", "employee", ["person_id"], "person"),
    ForeignKey("employee_position", "employee", ["position_id"], "position"),
    ForeignKey(
        "employee_manager", "employee", ["manager_person_id"], "person", ["person_id"]
    ),
    PrimaryKey("duration", ["emp_id", "position_id"]),
    ForeignKey("duration_employee", "duration", ["emp_id"], "employee"),
    ForeignKey("duration_position", "duration", ["position_id"], "position"),
    PrimaryKey("employee_salary", ["order_id"]),
    NotNull("employee_salary", ["emp_id", "salary", "effective_date"]),
    ForeignKey("salary_employee", "employee_salary", ["emp_id"], "employee"),
]


class PersonnelTables:
    """Normalized tables built from a warehouse's accepted lines, each written on first access.

    Before accessing a table, run `assign_ids` for it and for the tables it references.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.lines = warehouse.read(ACCEPTED)
        self._shared: dict[str, DataFrame] = {}

    @classmethod
    def from_export(cls, warehouse: Warehouse, export: DataFrame) -> PersonnelTables:
        """Reload from a single export as delivery 0, quarantining invalid lines with a reason.

        Raises `ValueError` if later deliveries have added ids, because those ids are permanent.
        """
        if warehouse.exists(KEY_MAP) and warehouse.read(KEY_MAP).filter(
            "added_in <> 0"
        ).take(1):
            raise ValueError(
                f"{warehouse.location} holds later deliveries; merge into it."
            )
        invalidate_all_keyed(warehouse)
        initial_export = export.withColumns({"delivery_no": lit(0), "added_in": lit(0)})
        warehouse.replace_screened(ACCEPTED, REJECTED, parse_lines(initial_export))
        return cls(warehouse)

    def assign_ids(
        self, *names: str, given: DataFrame | None = None, added_in: int | None = None
    ) -> None:
        """Assign surrogate keys for the named `KEYED_TABLES` and write the key map.

        Existing ids in `given` are preserved, and new ids continue each table's sequence. Pass
        `added_in` to scan only the lines that delivery added; `given` must then cover all others.
        """
        invalidate_all_keyed(self.warehouse)
        lines = (
            self.lines
            if added_in is None
            else self.lines.filter(col("added_in") == added_in)
        )
        schema = StructType.fromDDL(
            f"{NATURAL_KEY_SCHEMA}, added_in int, line_id bigint"
        )
        key_cols = schema.names[:-2]
        order_cols = schema.names[-2:]
        key_dfs = self._mentions(names, lines, schema)
        all_keys = reduce(DataFrame.union, key_dfs).withColumn("is_new", lit(True))
        if given is not None:
            all_keys = all_keys.union(
                conform(given.drop("id"), all_keys.schema, {"is_new": False})
            )
        distinct_keys = all_keys.groupBy(key_cols).agg(
            *(F.min(c).alias(c) for c in (*order_cols, "is_new"))
        )
        with materialized(distinct_keys.filter("is_new").drop("is_new")) as new_keys:
            key_map = with_windows(
                new_keys,
                WindowDefinition(
                    key_cols[:1], [*order_cols, *key_cols[1:]], id=RowNumber()
                ),
            )
            key_map = key_map.drop("line_id")
            if given is not None:
                # One row per table, so small enough to broadcast.
                max_ids = given.groupBy("table_name").agg(F.max("id").alias("last_id"))
                key_map = key_map.join(broadcast(max_ids), "table_name", "left")
                key_map = key_map.withColumn(
                    "id", col("id") + coalesce("last_id", lit(0))
                )
                key_map = given.unionByName(key_map.drop("last_id"))
            self.warehouse.replace(KEY_MAP, key_map)

    def build(self, *names: str) -> list[DataFrame]:
        """Build and write the named tables concurrently."""
        return run_concurrently(
            self.warehouse.spark, *(partial(getattr, self, name) for name in names)
        )

    def build_all(
        self, given: DataFrame | None = None, added_in: int | None = None
    ) -> None:
        """Write all eight tables, preserving ids in `given`, and raise if `CONSTRAINTS` fail."""
        with self._sharing("manager_names", self._manager_names()):
            self.assign_ids(*KEYED_TABLES, given=given, added_in=added_in)
            with self._sharing(
                "latest", self.latest(*_PERSONAL, *POST, "manager_name")
            ):
                tables = dict(zip(TABLES, self.build(*TABLES), strict=True))
        assert_no_violations(
            audit_constraints(CONSTRAINTS, tables.get), "the normalized tables"
        )

    def row_counts(self) -> DataFrame:
        """Return row counts for the eight stored tables and the quarantine table."""
        names = [*TABLES, REJECTED]
        zero_counts = self.warehouse.spark.tvf.explode(lit(names)).select("*", lit(0))
        row_markers = [
            self.warehouse.read(name).select(lit(name), lit(1)) for name in names
        ]
        counts = reduce(DataFrame.union, row_markers, zero_counts).toDF(
            "table_name", "rows"
        )
        return counts.groupBy("table_name").agg(F.sum("rows").alias("row_count"))

    @property
    def homes(self) -> DataFrame:
        """Lookup from raw home address to `address_id`, including former addresses."""
        return self._ids(
            "address_home", "address_id", col("address").alias("home_address")
        )

    @property
    def offices(self) -> DataFrame:
        """Lookup from raw department address to `address_id`."""
        return self._ids(
            "address_dep", "address_id", col("address").alias("department_address")
        )

    @property
    def posts(self) -> DataFrame:
        """Lookup from a position's natural key (`POST`) to `position_id`."""
        return self._ids(
            "position", "position_id", *POST[:2], col("address").alias(POST[2])
        )

    @property
    def emails(self) -> DataFrame:
        """Lookup from email to `emp_id`, which is also the employee's person id."""
        return self._ids("person", "emp_id", "email").dropna()

    @property
    def outsiders(self) -> DataFrame:
        """Lookup of `person_id` for external managers, who were not employees when first seen."""
        return self._ids("person", "person_id", "manager_name").dropna()

    def latest(self, *columns: str) -> DataFrame:
        """Return each employee's `email` and `emp_id`, with `columns` from their latest line."""
        if "latest" in self._shared:
            return self._shared["latest"].select("email", *columns, "emp_id")
        order_cols = ["start_date", "delivery_no", "line_id"]
        lines = last_per_key(
            self.lines.select("email", *columns, *order_cols), ["email"], order_cols
        )
        return lines.drop(*order_cols).join(self.emails, "email")

    @cached_property
    def address_home(self) -> DataFrame:
        """Home addresses, split into their parts."""
        rows = self.homes.select("address_id", *address_parts("home_address"))
        return self.warehouse.replace("address_home", rows)

    @cached_property
    def address_dep(self) -> DataFrame:
        """Department addresses, split into their parts."""
        rows = self.offices.select("address_id", *address_parts("department_address"))
        return self.warehouse.replace("address_dep", rows)

    @cached_property
    def department(self) -> DataFrame:
        """Department names."""
        return self.warehouse.replace(
            "department", self._ids("department", "dep_id", "department")
        )

    @cached_property
    def position(self) -> DataFrame:
        """Positions, with foreign keys to their department and department address."""
        joined = lookup_join(
            self.posts, self._ids("department", "dep_id", "department"), ["department"]
        )
        joined = lookup_join(joined, self.offices, ["department_address"])
        rows = joined.select("position_id", "position_title", "dep_id", "address_id")
        return self.warehouse.replace("position", rows)

    @cached_property
    def person(self) -> DataFrame:
        """Employees and managers, with a foreign key to their current home address, if known."""
        employees = self.latest(*_PERSONAL)
        joined = lookup_join(employees, self.homes, ["home_address"])
        external_managers = self.outsiders.toDF("emp_id", "employee_name")
        rows = joined.unionByName(external_managers, allowMissingColumns=True).select(
            col("emp_id").alias("person_id"),
            *name_parts("employee_name"),
            "dob",
            "address_id",
        )
        return self.warehouse.replace("person", rows)

    @cached_property
    def employee(self) -> DataFrame:
        """Employees, with foreign keys to their person record, current position and manager."""
        joined = lookup_join(self.latest(*POST, "manager_name"), self.posts, POST)
        joined = lookup_join(joined, self._managers(), ["manager_name"])
        person_id = col("emp_id").alias("person_id")
        rows = joined.select(
            "emp_id", person_id, "position_id", "email", "manager_person_id"
        )
        return self.warehouse.replace("employee", rows)

    @cached_property
    def duration(self) -> DataFrame:
        """One date range per employee and position, spanning any gaps between work periods.

        A period's end date comes from the last delivery containing it, so a later export can
        close an open period.
        """
        date_ranges = collapse_periods(
            _deduplicate_periods(self.lines), ["email", *POST], "start_date", "end_date"
        )
        joined = lookup_join(
            lookup_join(date_ranges, self.posts, POST), self.emails, ["email"]
        )
        rows = joined.select(
            "emp_id",
            "position_id",
            col("start_date").alias("hire_date"),
            col("end_date").alias("leave_date"),
        )
        return self.warehouse.replace("duration", rows)

    @cached_property
    def employee_salary(self) -> DataFrame:
        """Salary orders, with a foreign key to the employee."""
        orders = self._ids(
            "employee_salary", "order_id", "email", "salary", "effective_date"
        )
        joined = lookup_join(orders, self.emails, ["email"])
        rows = joined.select("order_id", "emp_id", "salary", "effective_date")
        return self.warehouse.replace("employee_salary", rows)

    def _ids(self, name: str, id_column: str, *key: str | Column) -> DataFrame:
        entries = self.warehouse.read(KEY_MAP).filter(col("table_name") == name)
        return entries.select(col("id").alias(id_column), *key)

    @contextmanager
    def _sharing(self, name: str, rows: DataFrame) -> Iterator[None]:
        """Materialize `rows` for reuse within the `with` block, and release them on exit."""
        with materialized(rows) as materialized_df:
            self._shared[name] = materialized_df
            try:
                yield
            finally:
                del self._shared[name]

    def _mentions(
        self, names: Sequence[str], lines: DataFrame, schema: StructType
    ) -> Iterator[DataFrame]:
        """Yield the natural keys found in `lines` for the named tables, including duplicates.

        The tables share one scan, except for salary orders: their key is nearly unique per line,
        so its cardinality is too high for a task to aggregate alongside the other keys.
        """
        if key_structs := [
            _natural_key_struct(n, schema) for n in names if n != "employee_salary"
        ]:
            yield lines.select(inline(array(*key_structs)))
        if "employee_salary" in names:
            key_cols = [
                col(source).alias(n)
                for n, source in KEYED_TABLES["employee_salary"].items()
            ]
            yield conform(
                lines.select(*key_cols, "added_in"),
                schema,
                {"table_name": "employee_salary"},
            )
        if "person" in names:
            external_managers = self._manager_names().filter(col("email").isNull())
            yield conform(external_managers, schema, {"table_name": "person"})

    def _manager_names(self) -> DataFrame:
        """Return each `manager_name`, its first delivery and its lowest matching `email`, if any."""
        if "manager_names" in self._shared:
            return self._shared["manager_names"]
        manager_cols = ["manager_name", "added_in", lit(None)]
        employee_cols = ["employee_name", lit(None), "email"]
        stacked = stack(lit(2), *manager_cols, *employee_cols).alias(
            "manager_name", "added_in", "email"
        )
        by_name = (
            self.lines.select(stacked)
            .dropna(subset=["manager_name"])
            .groupBy("manager_name")
        )
        aggregated = by_name.agg(
            F.min("added_in").alias("added_in"), F.min("email").alias("email")
        )
        return aggregated.filter(col("added_in").isNotNull())

    def _managers(self) -> DataFrame:
        """Resolve each `manager_name` to a person id.

        Among employees who ever had that name, pick the one with the lowest email. If there is
        none, fall back to the external manager with that name.
        """
        matched_names = self._manager_names().filter(col("email").isNotNull())
        employees = lookup_join(matched_names, self.emails, ["email"])
        person_id = coalesce("emp_id", "person_id").alias("manager_person_id")
        return employees.join(self.outsiders, "manager_name", "full").select(
            "manager_name", person_id
        )


def invalidate_all_keyed(warehouse: Warehouse) -> None:
    """Drop the `ALL_KEYED` marker. Call this before changing the accepted lines or the key map."""
    if warehouse.exists(ALL_KEYED):
        warehouse.drop(ALL_KEYED)


def extract_salary_records(lines: DataFrame) -> DataFrame:
    """Return each distinct `(email, effective_date, salary)` with its first `line_id`."""
    records = lines.groupBy("email", "start_date", "salary_amount").agg(
        F.min("line_id")
    )
    return records.toDF("email", "effective_date", "salary", "line_id")


def store_salary_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write and return each salary with its previous value; write current salaries separately."""
    salary_window = WindowDefinition(
        ["email"],
        ["effective_date", "line_id"],
        salary_old=Lag("salary", default=0),
        next_line_id=Lead("line_id"),
    )
    changes = with_windows(
        materialize(extract_salary_records(lines)), salary_window
    ).select(
        "email",
        "effective_date",
        col("salary").alias("salary_new"),
        "salary_old",
        (col("salary") - col("salary_old")).alias("difference"),
        col("next_line_id").isNull().alias("is_current"),
    )
    history = warehouse.replace("export_salary_history", changes)
    current = history.filter("is_current").withColumnRenamed("salary_new", "salary")
    warehouse.replace(
        "export_salary", current.select("email", "effective_date", "salary")
    )
    return history


def _natural_key_struct(name: str, schema: StructType) -> Column:
    """Build a line's natural key for one of the `KEYED_TABLES` as a struct matching `schema`."""
    values = {column: col(source) for column, source in KEYED_TABLES[name].items()}
    values |= {"table_name": lit(name), "added_in": col("added_in")}
    return struct(
        *(lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema)
    )


def _deduplicate_periods(lines: DataFrame) -> DataFrame:
    """Deduplicate periods, keeping the latest end date from the last delivery containing each.

    A null (open) end date counts as the latest. The delivery number and end date are packed into
    one integer so that `max` can select the result without a sort or a join.
    """
    open_end, epoch_offset = 2**32 - 1, 2**31
    encoded_end = coalesce(
        unix_date("end_date").cast("bigint") + epoch_offset, lit(open_end)
    )
    latest_end = F.max(
        shiftleft(col("delivery_no").cast("bigint"), 32) + encoded_end
    ).bitwiseAND(open_end)
    end_date = when(
        latest_end != open_end,
        date_from_unix_date((latest_end - epoch_offset).cast("int")),
    )
    return lines.groupBy("email", *POST, "start_date").agg(end_date.alias("end_date"))
