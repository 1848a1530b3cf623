"""Source table readers and explicit schemas. Schemas are never inferred from the files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

_EXPORT_FIELDS = """
    employee_name string, birth_date string, email string, home_address string,
    position_title string, department string, department_address string, manager_name string,
    work_period string, salary string"""

SCHEMAS = {
    "airports": """
        airport_code string, airport_name string, city string, latitude double, longitude double""",
    "aircrafts": "aircraft_code string, model string, range_km int, seats array<string>",
    "flights": """
        flight_id bigint, flight_no string, aircraft_code string, departure_airport string,
        arrival_airport string, scheduled_departure timestamp_ntz,
        actual_departure timestamp_ntz""",
    "ticket_flights": """
        ticket_no string, flight_id bigint, book_ref string, fare_conditions string,
        amount decimal(12,2)""",
    "boarding_passes": "ticket_no string, flight_id bigint, boarding_no int, seat_no string",
    "film": """
        film_id bigint, title string, special_features array<string>, film_year int,
        film_rental_rate decimal(12,2), film_duration int""",
    "rental": """
        rental_id bigint, inventory_id bigint, film_id bigint, store_id bigint, customer_id bigint,
        rental_date timestamp_ntz""",
    "payment": """
        payment_id bigint, customer_id bigint, staff_id bigint, staff_store_id bigint,
        rental_id bigint, amount decimal(12,2), payment_date timestamp_ntz""",
    "crm_feed": """
        line_id bigint, file_kind string, client_id bigint, client_firstname string,
        client_lastname string, client_email string, client_phone string, client_city string,
        client_country string, age int, utm_campaign string""",
    "user_activity_log": """
        client_id bigint, action_type string, hitdatetime timestamp_ntz,
        received_at timestamp_ntz""",
    "hr_export": f"line_id bigint, {_EXPORT_FIELDS}",
    "hr_later_exports": f"line_id bigint, delivery_no int, {_EXPORT_FIELDS}",
    "hr_change_log": """
        seq bigint, logged_at timestamp_ntz, target_table string, op string, txn_id bigint,
        savepoint_name string, emp_id bigint, order_id bigint, salary decimal(12,2),
        effective_from date, pos_id bigint, pos_title string, grade int, manager_pos_id bigint,
        create_date date, project_id bigint, project_name string, employees_id array<bigint>,
        amount decimal(12,2)""",
    "salary_order_log": """
        seq bigint, logged_at timestamp_ntz, op string, order_id bigint, emp_id bigint,
        salary decimal(12,2), effective_from date""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, mapping values to `schema` by position.

    The rows are embedded in the query plan, so Spark knows their size and starts no Python worker.
    """
    structs = array(*(struct(*map(lit, row)) for row in rows))
    typed_structs = structs.cast(ArrayType(StructType.fromDDL(schema)))
    return (
        spark.range(0, 1, numPartitions=1)
        .select(inline(typed_structs))
        .filter(lit(bool(rows)))
    )
