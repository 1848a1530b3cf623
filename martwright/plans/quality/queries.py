"""Data-quality audit entry points. Each returns its violations, or raises on any if `strict`.

Strict audits are evaluated eagerly, so running one before a load aborts the load on a violation
before any data is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from martwright.operators.constraints import (
    ForeignKey,
    audit_constraints,
    find_duplicate_keys,
    find_primary_key_violations,
    assert_no_violations,
    required,
    find_rule_violations,
)
from martwright.plans.marketing.feed import get_client_lines
from martwright.plans.personnel.deliveries import find_schema_violations
from martwright.plans.personnel.export import REQUIRED_FIELDS, union_deliveries
from martwright.plans.rentals.catalog import map_to_catalog_columns, film_rules
from martwright.sources.tables import read_table, read_tables

FOREIGN_KEYS = [
    ForeignKey("flight_aircraft", "flights", ["aircraft_code"], "aircrafts"),
    ForeignKey(
        "flight_arrival", "flights", ["arrival_airport"], "airports", ["airport_code"]
    ),
    ForeignKey(
        "pass_leg", "boarding_passes", ["ticket_no", "flight_id"], "ticket_flights"
    ),
    ForeignKey("rental_film", "rental", ["film_id"], "film"),
    ForeignKey("payment_rental", "payment", ["rental_id"], "rental"),
    ForeignKey("hit_client", "user_activity_log", ["client_id"], "client_lines"),
]


def check_required_columns(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List every null in a required field of the personnel export."""
    rules = [required(field, name=field) for field in REQUIRED_FIELDS]
    violations = find_rule_violations(
        read_table(spark, data_dir, "hr_export"), rules, ["line_id"]
    )
    return _report_violations(
        violations.withColumnRenamed("rule_name", "missing_column"), "hr_export", strict
    )


def check_unique_client_emails(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List the email addresses that appear in more than one client record."""
    duplicates = find_duplicate_keys(
        get_client_lines(read_table(spark, data_dir, "crm_feed")),
        ["client_email"],
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    return _report_violations(
        duplicates.withColumnRenamed("row_count", "line_count"), "client emails", strict
    )


def check_boarding_primary_key(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List duplicate seat assignments per flight and boarding passes with a null seat."""
    violations = find_primary_key_violations(
        read_table(spark, data_dir, "boarding_passes"),
        ["flight_id", "seat_no"],
        count_distinct("ticket_no").alias("ticket_count"),
    )
    report = violations.select(
        "flight_id", "seat_no", "violation", "row_count", "ticket_count"
    )
    return _report_violations(report, "boarding_passes", strict)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List the orphaned values for each foreign key between the source tables."""

    def read_source(name: str) -> DataFrame:
        if name == "client_lines":
            return get_client_lines(read_table(spark, data_dir, "crm_feed"))
        return read_table(spark, data_dir, name)

    orphans = audit_constraints(FOREIGN_KEYS, read_source).withColumnRenamed(
        "value", "missing_key"
    )
    return _report_violations(orphans, "foreign keys", strict)


def check_film_rules(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List all catalog rule violations for each source film."""
    films = map_to_catalog_columns(read_table(spark, data_dir, "film"))
    return _report_violations(
        find_rule_violations(films, film_rules(), ["film_id"]), "film", strict
    )


def check_hr_schema_rules(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List length violations and previously seen employees missing from each personnel export."""
    exports = union_deliveries(
        *read_tables(spark, data_dir, "hr_export", "hr_later_exports")
    )
    return _report_violations(
        find_schema_violations(exports), "the personnel exports", strict
    )


def _report_violations(violations: DataFrame, subject: str, strict: bool) -> DataFrame:
    if strict:
        assert_no_violations(violations, subject)
    return violations
