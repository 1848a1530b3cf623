"""Entry points for the personnel jobs, which read their source tables from a data directory.

Jobs that replay the change log are incremental: a rerun with the same `location` applies only the
statements logged since the previous run. Each statement is validated once, against the employees
and grades known at that time.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp

from martwright.folders import resolve_job_folder, materialize
from martwright.operators.comparison import CHANGE_KIND_COLUMN, diff_versions
from martwright.operators.constraints import (
    filter_valid_rows,
    refused,
    assert_no_violations,
)
from martwright.operators.periods import (
    count_members_at_month_ends,
    find_gaps_and_overlaps,
)
from martwright.operators.profiling import profile_functional_dependencies
from martwright.operators.transactions import summarize_transactions
from martwright.plans.personnel import (
    change_log,
    deliveries,
    export,
    listings,
    names,
    positions,
    projects,
    salaries,
    vacancies,
)
from martwright.plans.personnel.normalization import (
    PersonnelTables,
    store_salary_history,
)
from martwright.plans.personnel.salary_edits import run_insert_calls, update_salaries
from martwright.plans.personnel.salary_history import (
    CHANGE_COLUMNS,
    HISTORY_REPORT_COLUMNS,
    AuditedOrders,
    DeletableOrders,
    SalaryDimension,
    SalaryJob,
)
from martwright.sources.delimited import numbered_lines
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

ORDER_LOG = "salary_order_log"
EDIT_TIME = datetime(2025, 1, 15, 9, 30)


def hr_export_csv_load(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Read the personnel export from CSV files.

    If `files` is omitted, the export table is written to CSV and read back.
    """
    files = files or export.write_export_files(_read_export(spark, data_dir))
    return export.read_export_files(spark, files)


def hr_export_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every export line and split its composite fields into typed values."""
    return export.split_composite_fields(_read_export(spark, data_dir))


def hr_export_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile functional dependencies between export fields to guide normalization."""
    return profile_functional_dependencies(_read_export(spark, data_dir), export.FIELDS)


def hr_export_normalize(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the full normalization job, from CSV files to eight validated tables.

    Returns the row count of each table and of the rejected lines. If `files` is omitted, the export
    table is written to CSV in line order and read back.
    """
    files = files or export.write_export_files(
        _read_export(spark, data_dir).orderBy("line_id")
    )
    with numbered_lines(export.read_export_files(spark, files), "line_id") as lines:
        tables = PersonnelTables.from_export(Warehouse(spark, location), lines)
    tables.build_all()
    return tables.row_counts()


def hr_export_incremental_normalize(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Merge the exports into the normalized tables in order, preserving existing surrogate keys."""
    lines = _read_all_exports(spark, data_dir)
    warehouse = Warehouse(spark, location)
    delivery_numbers = {
        number for (number,) in lines.select("delivery_no").distinct().collect()
    }
    for number in sorted({0, *delivery_numbers}):
        deliveries.merge_export(
            warehouse, lines.filter(col("delivery_no") == number), number
        )
    return listings.list_stored_keys(warehouse)


def hr_export_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct lines added or removed in each export relative to the previous one."""
    changes = diff_versions(
        _read_all_exports(spark, data_dir).drop("line_id"), "delivery_no"
    )
    return changes.select("delivery_no", CHANGE_KIND_COLUMN, *export.FIELDS)


def hr_address_tables(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store the export's home and department addresses as two keyed tables."""
    return listings.list_addresses(_build_personnel_tables(spark, data_dir, location))


def hr_person_table(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store the export's employees and managers in a single person table."""
    return listings.list_persons(_build_personnel_tables(spark, data_dir, location))


def hr_position_table(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store the export's departments and positions, linked by foreign keys instead of text."""
    return listings.positions(_build_personnel_tables(spark, data_dir, location))


def hr_employee_table(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store the export's employees with their current position and manager."""
    return listings.employees(_build_personnel_tables(spark, data_dir, location))


def hr_duration_table(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store the start and end dates of every position each employee held."""
    return listings.list_durations(_build_personnel_tables(spark, data_dir, location))


def hr_export_salary_history(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Store the export's salaries in current and history tables, and return the history."""
    valid_lines = filter_valid_rows(export.parse_lines(_read_export(spark, data_dir)))
    return store_salary_history(Warehouse(spark, location), valid_lines)


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's headcount at every month end."""
    valid_lines = filter_valid_rows(export.parse_lines(_read_export(spark, data_dir)))
    counts = count_members_at_month_ends(
        valid_lines, "department", "email", "start_date", "end_date"
    )
    return counts.withColumnRenamed("members", "headcount")


def hr_period_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps and overlaps between work periods, which the duration table does not expose."""
    valid_lines = filter_valid_rows(export.parse_lines(_read_export(spark, data_dir)))
    by_period = valid_lines.groupBy("email", "start_date", "end_date")
    periods = materialize(by_period.agg(F.min("line_id").alias("line_id")))
    return find_gaps_and_overlaps(periods, "email", "start_date", "end_date", "line_id")


def dictionary_bridge_build(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Build title, department and manager lookup tables, and list their bridge rows by name."""
    warehouse = Warehouse(spark, location)
    names.build_dictionaries(warehouse, _read_export(spark, data_dir))
    return names.resolve_bridge_names(warehouse)


def dictionary_append_serial(
    spark: SparkSession,
    data_dir: str,
    *,
    second_load_from: date = date(2018, 1, 1),
    location: str | None = None,
) -> DataFrame:
    """Append project names to a lookup table in two loads, preserving existing surrogate keys."""
    log = _log(spark, data_dir)
    warehouse = Warehouse(spark, location)
    is_first_load = col("logged_at").cast("date") < second_load_from
    names.add_project_names(warehouse, log.filter(is_first_load), load_no=1)
    project_names = names.add_project_names(
        warehouse, log.filter(~is_first_load), load_no=2
    )
    names.check_project_names(warehouse)
    return project_names


def salary_table_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate, apply and log the salary statements, and return the stored orders."""
    job = _run_salary_job(AuditedOrders, spark, data_dir, location, strict)
    return job.salaries.read().select(*salaries.ORDER_COLUMNS)


def salary_audit_history(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the salary job and return its audit trail: every change with the previous salary."""
    job = _run_salary_job(AuditedOrders, spark, data_dir, location, strict)
    return job.history.read().select(*HISTORY_REPORT_COLUMNS)


def salary_order_deletes(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply the follow-up order log, which includes deletes, and return its history rows."""
    job = _run_salary_job(DeletableOrders, spark, data_dir, location, strict)
    job.catch_up(read_table(spark, data_dir, ORDER_LOG), ORDER_LOG)
    return job.history_of(ORDER_LOG)


def salary_order_direct_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = EDIT_TIME,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert the follow-up order log's new orders directly, and return the status of each.

    History rows are timestamped with `as_of`, or the current time if it is None. With `strict`, a
    single rejected order fails the whole batch.
    """
    job = _run_salary_job(AuditedOrders, spark, data_dir, location, strict=False)
    job.strict = strict
    inserts = read_table(spark, data_dir, ORDER_LOG).filter(col("op") == "insert")
    return run_insert_calls(job, inserts.select("seq", *salaries.ORDER_COLUMNS), as_of)


def salary_scd4_current(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Update the SCD Type 4 salary dimension and return its current table, one row per employee."""
    current = _run_salary_job(
        SalaryDimension, spark, data_dir, location, strict
    ).salaries.read()
    return current.select("emp_id", "order_id", "salary", "effective_from", "last_seq")


def salary_scd4_history(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Update the SCD Type 4 salary dimension and return its history table."""
    job = _run_salary_job(SalaryDimension, spark, data_dir, location, strict)
    return job.history.read().select(*HISTORY_REPORT_COLUMNS)


def salary_floor_raise(
    spark: SparkSession,
    data_dir: str,
    *,
    floor: Decimal = Decimal("40000"),
    as_of: datetime | None = EDIT_TIME,
    location: str | None = None,
) -> DataFrame:
    """Raise salaries in the dimension to at least `floor`, and return the resulting history rows.

    The rows are timestamped with `as_of`, or the current time if it is None. Rerunning with the
    same floor and timestamp is a no-op.
    """
    job = _run_salary_job(SalaryDimension, spark, data_dir, location, strict=False)
    edit_time = as_of or spark.range(1).select(localtimestamp()).first()[0]
    edit_name = f"raise to {floor} at {edit_time}"
    update_salaries(job, lit(floor), col("salary") < floor, edit_name, edit_time)
    return job.history_of(edit_name).select("emp_id", *CHANGE_COLUMNS)


def salary_change_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the salary statements without applying them, and store the rejects with reasons."""
    log = _log(spark, data_dir)
    statements = change_log.get_salary_statements(log)
    employees = change_log.employees(log)
    rejects = refused(salaries.validate_statements(statements, employees))
    if strict:
        assert_no_violations(rejects, "the salary statements")
    stored = Warehouse(spark, location).replace("salary_statements_refused", rejects)
    return stored.select("seq", "op", "order_id", "emp_id", "reason")


def current_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest and previous salary by effective date."""
    return salaries.get_current_salaries(_load_final_orders(spark, data_dir))


def salary_newest_other_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every salary order with the latest of the employee's other orders."""
    return salaries.with_latest_other_order(_load_final_orders(spark, data_dir))


def payroll_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of paid employees and the total payroll at every month end."""
    return salaries.compute_monthly_payroll(_load_final_orders(spark, data_dir))


def position_grade_guard(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate position statements, separating out those that reference an unknown grade."""
    log = _log(spark, data_dir)
    validated = positions.validate_grades(
        change_log.position_statements(log), change_log.grades(log)
    )
    stored = positions.store_validation_results(
        Warehouse(spark, location), validated, strict
    )
    return stored.select(*positions.VALIDATION_REPORT_COLUMNS)


def grade_not_in_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which invalid grades a plain NOT IN would miss because the lookup contains a null."""
    log = _log(spark, data_dir)
    return positions.evaluate_grade_not_in(
        change_log.position_statements(log), change_log.grades(log)
    )


def position_table_merge(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Merge the logged statements that pass grade validation into the stored position table."""
    log = _log(spark, data_dir)
    job = positions.PositionTable(
        resolve_job_folder(spark, location), change_log.grades(log)
    )
    job.catch_up(change_log.position_statements(log))
    return job.positions.read()


def position_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each position's management chain up to the root, and flag cycles."""
    return positions.resolve_hierarchy(_get_latest_positions(_log(spark, data_dir)))


def vacancy_count(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = "специалист",
    start: date | None = date(2013, 6, 20),
    end: date | None = date(2016, 1, 27),
) -> DataFrame:
    """Count the vacancies published for one job title in a date range."""
    log = _log(spark, data_dir)
    return vacancies.count_for_title(
        change_log.get_vacancies(log), _get_latest_positions(log), title, start, end
    )


def vacancy_counts_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published vacancies by job title and year."""
    log = _log(spark, data_dir)
    return vacancies.count_by_title(
        change_log.get_vacancies(log), _get_latest_positions(log)
    )


def project_transaction_replay(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Rebuild the projects table from the changes that were committed and not rolled back."""
    transactions = change_log.get_project_transactions(_log(spark, data_dir))
    return projects.rebuild_projects(Warehouse(spark, location), transactions)


def transaction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which transactions committed, and how many of their project changes took effect."""
    log = _log(spark, data_dir)
    statements = change_log.get_project_transactions(log).drop(
        *change_log.PROJECT_COLUMNS
    )
    return summarize_transactions(statements, log.select("txn_id").dropna())


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hr_export")


def _read_all_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    later_exports = read_table(spark, data_dir, "hr_later_exports")
    return export.union_deliveries(_read_export(spark, data_dir), later_exports)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hr_change_log")


def _build_personnel_tables(
    spark: SparkSession, data_dir: str, location: str | None
) -> PersonnelTables:
    return PersonnelTables.from_export(
        Warehouse(spark, location), _read_export(spark, data_dir)
    )


def _load_final_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return salaries.compute_final_orders(
        change_log.get_salary_statements(log), change_log.employees(log)
    )


def _get_latest_positions(log: DataFrame) -> DataFrame:
    return positions.get_latest_positions(change_log.position_statements(log))


def _run_salary_job(
    kind: type[SalaryJob],
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    strict: bool,
) -> SalaryJob:
    log = _log(spark, data_dir)
    job = kind(
        resolve_job_folder(spark, location), change_log.employees(log), strict=strict
    )
    job.catch_up(change_log.get_salary_statements(log))
    return job
