"""Denormalized views of the personnel tables, with foreign keys resolved to readable values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import StructType

from martwright.operators.joins import lookup_join
from martwright.plans.personnel.export import ADDRESS_PARTS, format_address
from martwright.plans.personnel.normalization import (
    KEY_MAP,
    NATURAL_KEY_SCHEMA,
    POST,
    PersonnelTables,
)
from martwright.sources.warehouse import Warehouse


def list_addresses(tables: PersonnelTables) -> DataFrame:
    """List home and department addresses, distinguished by `kind`."""
    tables.assign_ids("address_home", "address_dep")
    home, office = tables.build("address_home", "address_dep")
    addresses = home.withColumn("kind", lit("home")).union(
        office.withColumn("kind", lit("dep"))
    )
    return addresses.select("kind", *ADDRESS_PARTS, "address_id")


def positions(tables: PersonnelTables) -> DataFrame:
    """List positions with their department and department address."""
    tables.assign_ids("position", "department", "address_dep")
    tables.build("position", "department", "address_dep")
    return (
        tables.position.join(tables.department, "dep_id")
        .join(tables.address_dep, "address_id")
        .select(
            "position_title",
            "department",
            *ADDRESS_PARTS,
            "position_id",
            "dep_id",
            "address_id",
        )
    )


def list_persons(tables: PersonnelTables) -> DataFrame:
    """List persons with their home address and, for employees, their email."""
    tables.assign_ids("person", "address_home")
    tables.build("person", "address_home")
    return (
        tables.person.join(
            tables.emails.toDF("person_id", "email"), "person_id", "left"
        )
        .join(tables.address_home, "address_id", "left")
        .select("email", "first_name", "last_name", "dob", *ADDRESS_PARTS, "person_id")
    )


def employees(tables: PersonnelTables) -> DataFrame:
    """List employees with their position and their manager's name and email."""
    tables.assign_ids("person", "position")
    details = tables.latest("employee_name", *POST, "manager_name").drop("emp_id")
    managers = tables.emails.toDF("manager_person_id", "manager_email")
    enriched = lookup_join(
        tables.employee.join(details, "email"), managers, ["manager_person_id"]
    )
    return enriched.select(
        "email", "employee_name", *POST, "manager_name", "manager_email", "emp_id"
    )


def list_durations(tables: PersonnelTables) -> DataFrame:
    """List the hire and leave dates for each employee and position."""
    tables.assign_ids("person", "position")
    return (
        tables.duration.join(tables.emails, "emp_id")
        .join(tables.posts, "position_id")
        .select("email", *POST, "hire_date", "leave_date")
    )


def list_stored_keys(warehouse: Warehouse) -> DataFrame:
    """List the natural key, first delivery and `id` of every stored row with a surrogate key."""
    read = warehouse.read
    key_map = warehouse.read(KEY_MAP)
    home_addresses, office_addresses = (
        read(name).withColumn("address", format_address())
        for name in ("address_home", "address_dep")
    )
    position_df = (
        read("position")
        .join(read("department"), "dep_id")
        .join(office_addresses, "address_id")
    )
    employee_df = read("employee")
    external_manager = when(
        col("email").isNull(), concat_ws(" ", "first_name", "last_name")
    )
    person_df = (
        read("person")
        .join(employee_df, "person_id", "left")
        .withColumn("manager_name", external_manager)
    )
    tables = {
        "address_home": (home_addresses, "address_id"),
        "address_dep": (office_addresses, "address_id"),
        "department": (read("department"), "dep_id"),
        "position": (position_df, "position_id"),
        "person": (person_df, "person_id"),
        "employee": (employee_df.join(position_df, "position_id"), "emp_id"),
        "employee_salary": (
            read("employee_salary").join(employee_df, "emp_id"),
            "order_id",
        ),
    }
    schema = StructType.fromDDL(f"{NATURAL_KEY_SCHEMA}, id bigint")
    key_dfs = [
        table.withColumns({"table_name": lit(name), "id": col(id_column)}).to(schema)
        for name, (table, id_column) in tables.items()
    ]
    id_source = when(col("table_name") == "employee", "person").otherwise(
        col("table_name")
    )
    first_deliveries = key_map.select(
        col("table_name").alias("numbered_as"), "id", "added_in"
    )
    all_keys = reduce(DataFrame.union, key_dfs).withColumn("numbered_as", id_source)
    return all_keys.join(first_deliveries, ["numbered_as", "id"]).select(
        *schema.names[:-1], "added_in", "id"
    )
