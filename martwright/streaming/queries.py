"""Entry points that replay a source table as a stream and return the resulting target table.

Each stream stores its inbox, checkpoint and tables under its own `location`. A rerun with the same
location resumes from the checkpoint and ingests every row added to the source since the last run.
The transformations are shared with the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.folders import ensure_folder, resolve_job_folder, materialize
from martwright.functions.dates import interval_to_seconds
from martwright.plans.marketing.activity import compute_client_milestones
from martwright.plans.personnel import change_log, positions
from martwright.plans.personnel.projects import CommittedChanges
from martwright.plans.personnel.salary_history import (
    HISTORY_REPORT_COLUMNS,
    AuditedOrders,
    SalaryDimension,
)
from martwright.plans.rentals.sales import aggregate_daily_sales
from martwright.sources.incremental import IncrementalJob, KeyedTable
from martwright.sources.tables import read_table, read_tables
from martwright.streaming.boardings import FlightSeats
from martwright.streaming.inbox import replay_table
from martwright.streaming.sinks import (
    append_partitioned,
    apply_batches,
    upsert_aggregate,
)

DELIVERIES = 3

MILESTONES_SCHEMA = (
    "client_id bigint, fst_visit_dt date, registration_dt date, is_registration int"
)
SALES_SCHEMA = (
    "staff_id bigint, payment_day date, payment_count bigint, day_amount decimal(22,2)"
)


def stream_grade_guard(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Validate the grade of each incoming position statement, storing invalid ones separately."""
    log_df = read_table(spark, data_dir, "hr_change_log")
    folder = resolve_job_folder(spark, location)
    grades_df = materialize(change_log.grades(log_df).distinct())
    output_path = f"{folder}/verdicts"

    def start_query(statements_df: DataFrame, checkpoint: str) -> StreamingQuery:
        validation_df = positions.validate_grades(statements_df, grades_df)
        return append_partitioned(validation_df, output_path, "verdict", checkpoint)

    ensure_folder(spark, output_path)
    _replay_with_checkpoint(
        change_log.position_statements(log_df),
        col("seq"),
        folder,
        start_query,
        deliveries,
    )
    validation_df = spark.read.schema(positions.VALIDATION_SCHEMA).parquet(output_path)
    return validation_df.select(*positions.VALIDATION_REPORT_COLUMNS)


def stream_position_table(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Apply inserts, updates and deletes that pass grade validation to the position table."""
    log_df = read_table(spark, data_dir, "hr_change_log")
    folder = resolve_job_folder(spark, location)
    job = positions.PositionTable(
        folder, materialize(change_log.grades(log_df).distinct())
    )
    _replay_change_log(change_log.position_statements(log_df), job, folder, deliveries)
    return job.positions.read()


def stream_salary_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Apply incoming salary statements to the order table and return the audit trail."""
    log_df = read_table(spark, data_dir, "hr_change_log")
    folder = resolve_job_folder(spark, location)
    job = AuditedOrders(folder, materialize(change_log.employees(log_df)))
    _replay_change_log(
        change_log.get_salary_statements(log_df), job, folder, deliveries
    )
    return job.history.read().select(*HISTORY_REPORT_COLUMNS)


def stream_salary_scd4(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain the SCD Type 4 salary dimension and return its history with current rows flagged."""
    log_df = read_table(spark, data_dir, "hr_change_log")
    folder = resolve_job_folder(spark, location)
    job = SalaryDimension(folder, materialize(change_log.employees(log_df)))
    _replay_change_log(
        change_log.get_salary_statements(log_df), job, folder, deliveries
    )
    return job.flagged_history()


def stream_committed_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Emit project changes once their transaction commits, excluding rolled-back changes."""
    log_df = read_table(spark, data_dir, "hr_change_log")
    folder = resolve_job_folder(spark, location)
    job = CommittedChanges(spark, folder)
    _replay_change_log(
        change_log.get_project_transactions(log_df), job, folder, deliveries
    )
    return job.released.read()


def stream_client_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Keep each client's first visit and registration current, however late a hit arrives."""
    folder = resolve_job_folder(spark, location)
    table = KeyedTable(
        spark, f"{folder}/client_activity", MILESTONES_SCHEMA, ["client_id"]
    )

    def start_query(events_df: DataFrame, checkpoint: str) -> StreamingQuery:
        return upsert_aggregate(compute_client_milestones(events_df), table, checkpoint)

    epoch = lit("1970-01-01").cast("timestamp_ntz")
    received_seconds = interval_to_seconds(col("received_at") - epoch)
    _replay_with_checkpoint(
        read_table(spark, data_dir, "user_activity_log"),
        received_seconds,
        folder,
        start_query,
        deliveries,
    )
    return table.read()


def stream_staff_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain daily sales per staff member. Late-arriving payments update their payment day."""
    folder = resolve_job_folder(spark, location)
    table = KeyedTable(
        spark, f"{folder}/daily_sales", SALES_SCHEMA, ["staff_id", "payment_day"]
    )

    def start_query(payments_df: DataFrame, checkpoint: str) -> StreamingQuery:
        return upsert_aggregate(aggregate_daily_sales(payments_df), table, checkpoint)

    _replay_with_checkpoint(
        read_table(spark, data_dir, "payment"),
        col("payment_id"),
        folder,
        start_query,
        deliveries,
    )
    return table.read()


def stream_flight_boardings(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Track occupied and free seats per flight, deduplicating incoming boarding passes."""
    folder = resolve_job_folder(spark, location)
    job = FlightSeats(folder, *read_tables(spark, data_dir, "flights", "aircrafts"))

    def start_query(passes_df: DataFrame, checkpoint: str) -> StreamingQuery:
        return apply_batches(passes_df, job, checkpoint)

    boarding_order = coalesce("boarding_no", lit(0))
    _replay_with_checkpoint(
        read_table(spark, data_dir, "boarding_passes"),
        boarding_order,
        folder,
        start_query,
        deliveries,
    )
    return job.seats.read()


def _replay_with_checkpoint(
    rows: DataFrame,
    position: Column,
    folder: str,
    start: Callable[[DataFrame, str], StreamingQuery],
    deliveries: int,
) -> None:
    inbox = f"{folder}/inbox"
    checkpoint = f"{folder}/checkpoint"
    replay_table(
        rows,
        position,
        inbox,
        lambda stream_df: start(stream_df, checkpoint),
        deliveries,
    )


def _replay_change_log(
    statements_df: DataFrame, job: IncrementalJob, folder: str, deliveries: int
) -> None:
    def start_query(stream_df: DataFrame, checkpoint: str) -> StreamingQuery:
        return apply_batches(stream_df, job, checkpoint)

    _replay_with_checkpoint(statements_df, col("seq"), folder, start_query, deliveries)
