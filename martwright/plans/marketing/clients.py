"""Load the client table from files, backfill ages and apply contact corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from martwright.folders import materialized, create_scratch_folder
from martwright.operators.changes import (
    OUTCOME_COLUMN,
    find_unmatched_staging,
    update_from,
)
from martwright.operators.constraints import (
    REASON_COLUMN,
    Rule,
    filter_valid_rows,
    max_length,
    refused,
    assert_no_violations,
    required,
    with_rejection_reason,
)
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import first_per_key
from martwright.sources.delimited import Dialect, read_delimited, write_delimited
from martwright.sources.warehouse import Warehouse

CLIENTS = "clients"
REJECTED_LINES = "client_lines_refused"
REJECTED_DELIVERY_LINES = "delivered_lines_refused"
AGE_STAGING = "age_staging"
AGE_CONFLICTS = "age_conflicts"
AGE_MISMATCHES = "age_mismatches"
CONTACT_STAGING = "contact_staging"
REJECTED_CONTACTS = "contact_staging_refused"

FILE_DIALECT = Dialect(separator=",")
PLAIN_FILE_SCHEMA = """
    client_id bigint, client_firstname string, client_lastname string, client_email string,
    client_phone string, client_city string"""
FILE_SCHEMA = f"line_id bigint, {PLAIN_FILE_SCHEMA}"

MAX_TEXT_LENGTH = 100
_LENGTH_CHECKED_COLUMNS = [
    "client_firstname",
    "client_lastname",
    "client_email",
    "client_city",
]
_CORRECTED_COLUMNS = ["client_phone", "client_city"]
_KEY = ["client_id"]


def write_client_files(lines: DataFrame, output_dir: str | None = None) -> str:
    """Write client lines as CSV files with a header and return the output directory."""
    output_dir = (
        output_dir or create_scratch_folder(lines.sparkSession, "client_files").path
    )
    write_delimited(lines, output_dir, FILE_DIALECT)
    return output_dir


def load_client_files(warehouse: Warehouse, path: str) -> DataFrame:
    """Load CSV files into the client table and quarantine invalid lines.

    The rejection reasons are `null_key`, `duplicate_key` (an earlier line has the same client id)
    and `too_long`.
    """
    with materialized(
        read_delimited(warehouse.spark, path, FILE_SCHEMA, FILE_DIALECT)
    ) as lines:
        first_lines = lines.groupBy(*_KEY).agg(F.min("line_id").alias("first_line_id"))
        rules = [
            required("client_id", "null_key"),
            Rule("duplicate_key", col("line_id") == col("first_line_id")),
            *_length_rules(),
        ]
        validated = with_rejection_reason(
            lookup_join(lines, first_lines, _KEY), rules
        ).drop("first_line_id")
        return warehouse.replace_screened(CLIENTS, REJECTED_LINES, validated)


def append_client_files(
    warehouse: Warehouse, path: str, delivery_no: int, *, strict: bool = False
) -> None:
    """Append a delivery of six-column CSV files to the client table, creating it if needed.

    Existing clients are not modified. There are no line numbers to break ties, so all lines that
    share a client id are rejected. With `strict`, any rejection raises before a table is changed.
    The load is idempotent: only missing rows are appended, so a failed delivery can be retried.
    """
    lines = read_delimited(warehouse.spark, path, PLAIN_FILE_SCHEMA, FILE_DIALECT)
    with (
        materialized(lines.withColumn("delivery_no", lit(delivery_no))) as staged,
        materialized(
            _validate_delivery(staged, _read_or_empty(warehouse, CLIENTS, staged))
        ) as validated,
    ):
        rejects = refused(validated).drop("stored_in")
        if strict:
            assert_no_violations(rejects, f"client delivery {delivery_no}")
        new_clients = (
            filter_valid_rows(validated)
            .filter(col("stored_in").isNull())
            .drop("stored_in")
        )
        existing_rejects = _read_or_empty(warehouse, REJECTED_DELIVERY_LINES, rejects)
        _append_rows(
            warehouse, REJECTED_DELIVERY_LINES, rejects.exceptAll(existing_rejects)
        )
        _append_rows(warehouse, CLIENTS, new_clients)


def build_delivery_report(warehouse: Warehouse) -> DataFrame:
    """Return every line of all appended deliveries with its `delivery_no` and `status`."""
    rejects = warehouse.read(REJECTED_DELIVERY_LINES).withColumnRenamed(
        REASON_COLUMN, "status"
    )
    loaded = warehouse.read(CLIENTS).dropna(subset=["delivery_no"])
    columns = ["delivery_no", *rejects.drop("delivery_no").columns]
    return (
        loaded.withColumn("status", lit("loaded"))
        .select(columns)
        .union(rejects[columns])
    )


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return every line of the last load with its `status`: `loaded` or the rejection reason."""
    loaded = warehouse.read(CLIENTS).withColumn("status", lit("loaded"))
    return loaded.unionByName(
        warehouse.read(REJECTED_LINES).withColumnRenamed(REASON_COLUMN, "status")
    )


def get_loadable_clients(lines: DataFrame) -> DataFrame:
    """Return the clients that a load of `lines` would accept, without reporting rejected lines."""
    first_lines = first_per_key(
        lines.filter(col("client_id").isNotNull()), _KEY, ["line_id"]
    )
    return filter_valid_rows(with_rejection_reason(first_lines, _length_rules())).drop(
        "line_id"
    )


def with_ages(clients: DataFrame, age_lines: DataFrame) -> DataFrame:
    """Add an `age` column, which is null if a client's age lines are missing or conflicting."""
    with_null_age = clients.withColumn("age", lit(None).cast("int"))
    return update_from(with_null_age, age_lines, _KEY, ["age"]).table.drop(
        OUTCOME_COLUMN
    )


def backfill_ages(warehouse: Warehouse) -> DataFrame:
    """Add `age` to the client table and backfill it from the staging table.

    Conflicting staging lines for a client are quarantined, and no new clients are inserted.
    Returns the clients with the `outcome` for each.
    """
    clients = warehouse.read(CLIENTS)
    if "age" not in clients.columns:
        clients = warehouse.add_column(CLIENTS, "age", "int")
    result = update_from(clients, warehouse.read(AGE_STAGING), _KEY, ["age"])
    warehouse.replace_all(
        {CLIENTS: result.table.drop(OUTCOME_COLUMN), AGE_CONFLICTS: result.refused}
    )
    return result.table


def reconcile_ages(warehouse: Warehouse) -> DataFrame:
    """Write and return the staging lines that do not match the client table.

    The staging table is dropped only if there are no mismatches, so no staged age is lost.
    """
    unmatched = find_unmatched_staging(
        warehouse.read(CLIENTS), warehouse.read(AGE_STAGING), _KEY, ["age"]
    )
    report = unmatched.select(
        "line_id",
        "client_id",
        col("age").alias("staged_age"),
        col("stored.age").alias("stored_age"),
        when(col("stored").isNull(), "no_client")
        .otherwise("age_differs")
        .alias("problem"),
    )
    mismatches = warehouse.replace(AGE_MISMATCHES, report)
    if mismatches.isEmpty():
        warehouse.drop(AGE_STAGING)
    return mismatches


def extract_corrections(lines: DataFrame) -> DataFrame:
    """Return the latest line of each client with multiple lines as a contact correction."""
    latest_line = max_by(struct("line_id", *_CORRECTED_COLUMNS), "line_id")
    return (
        lines.filter(col("client_id").isNotNull())
        .groupBy(*_KEY)
        .agg(latest_line.alias("last"), count("*").alias("line_count"))
        .filter(col("line_count") > 1)
        .select(*_KEY, "last.*")
    )


def correct_contacts(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Overwrite phone and city in the client table, even with nulls, and flag `updated` rows.

    Corrections with a city longer than `MAX_TEXT_LENGTH` are quarantined.
    """
    validated = with_rejection_reason(
        staging, [max_length("client_city", MAX_TEXT_LENGTH, "too_long")]
    )
    valid_corrections = warehouse.replace_screened(
        CONTACT_STAGING, REJECTED_CONTACTS, validated
    )
    corrected = update_from(
        warehouse.read(CLIENTS), valid_corrections, _KEY, _CORRECTED_COLUMNS
    ).table
    warehouse.replace(CLIENTS, corrected.drop(OUTCOME_COLUMN))
    return corrected.withColumn("updated", col(OUTCOME_COLUMN) == "updated").drop(
        OUTCOME_COLUMN
    )


def _validate_delivery(lines: DataFrame, existing_clients: DataFrame) -> DataFrame:
    """Add a rejection `reason` and, for existing clients, their delivery number as `stored_in`."""
    existing_keys = existing_clients.select(
        *_KEY, struct("delivery_no").alias("stored_in")
    )
    key_counts = lines.groupBy(*_KEY).count().join(existing_keys, _KEY, "left")
    is_new = col("stored_in").isNull()
    existing_delivery_no = col("stored_in.delivery_no")
    delivery_no = col("delivery_no")
    rules = [
        required("client_id", "null_key"),
        Rule(
            "already_stored",
            is_new | (existing_delivery_no >= delivery_no).eqNullSafe(True),
        ),
        Rule("duplicate_key", col("count") == 1),
        *_length_rules(),
        # Check against later deliveries last, so a rerun produces the same rejection reasons.
        Rule("already_stored", existing_delivery_no == delivery_no),
    ]
    return with_rejection_reason(lookup_join(lines, key_counts, _KEY), rules).drop(
        "count"
    )


def _read_or_empty(
    warehouse: Warehouse, table_name: str, template: DataFrame
) -> DataFrame:
    """Read a table with the schema of `template`, tolerating a missing table or missing columns."""
    return (
        warehouse.read(table_name).to(template.schema)
        if warehouse.exists(table_name)
        else template.limit(0)
    )


def _append_rows(warehouse: Warehouse, table_name: str, df: DataFrame) -> None:
    if not warehouse.exists(table_name):
        warehouse.create(table_name, df.schema.toDDL())
    if "delivery_no" not in warehouse.read(table_name).columns:
        warehouse.add_column(table_name, "delivery_no", "int")
    warehouse.append(table_name, df)


def _length_rules() -> list[Rule]:
    return [
        max_length(column, MAX_TEXT_LENGTH, "too_long")
        for column in _LENGTH_CHECKED_COLUMNS
    ]
