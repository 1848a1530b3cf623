"""Read, write, parse and validate the flat personnel export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from martwright.folders import create_scratch_folder
from martwright.functions.dates import parse_day_first
from martwright.functions.text import empty_as_null
from martwright.operators.constraints import (
    REASON_COLUMN,
    Rule,
    required,
    with_rejection_reason,
)
from martwright.sources.delimited import Dialect, read_delimited, write_delimited

FIELDS = [
    "employee_name",
    "birth_date",
    "email",
    "home_address",
    "position_title",
    "department",
    "department_address",
    "manager_name",
    "work_period",
    "salary",
]
REQUIRED_FIELDS = [
    field for field in FIELDS if field not in ("birth_date", "manager_name")
]
ADDRESS_PARTS = ["city", "building_no", "street"]

FILE_DIALECT = Dialect(
    separator=";",
    line_end="\r\n",
    byte_order_mark=True,
    padding=16,
    skip_blank_lines=False,
)
FILE_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)

# Composite field formats: `Given Surname`, `City, building street` and `start - end`.
_NAME_PATTERN = r"(?s)\A([^ ]+) (.+)\z"
_ADDRESS_PATTERN = r"(?s)\A([^,]+), ((?:Studio )?[0-9]+) (.+)\z"
_PERIOD_PATTERN = r"\A(\S+) - (\S+)\z"
_SALARY_PATTERN = r"\A[0-9]{1,10}\z"
_OPEN_END_SUFFIX = " - now"


def write_export_files(export: DataFrame, folder: str | None = None) -> str:
    """Write export lines in the spreadsheet's delimited format and return the output folder."""
    folder = folder or create_scratch_folder(export.sparkSession, "export_files").path
    write_delimited(export.select(*FIELDS), folder, FILE_DIALECT)
    return folder


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ten export fields as raw strings. A line with missing fields fails the job."""
    return _nullify_empty_strings(
        read_delimited(spark, path, FILE_SCHEMA, FILE_DIALECT)
    )


def union_deliveries(initial_export: DataFrame, later_exports: DataFrame) -> DataFrame:
    """Union the initial export, as `delivery_no` 0, with the later deliveries."""
    return later_exports.unionByName(initial_export.withColumn("delivery_no", lit(0)))


def parse_lines(export: DataFrame) -> DataFrame:
    """Add typed `dob`, `start_date`, `end_date` and `salary_amount` columns, plus a `reason`.

    `reason` is the first validation rule the line fails, or null for a valid line. Values are not
    trimmed or repaired, and the original columns are preserved.
    """
    start, end = (
        regexp_extract("work_period", _PERIOD_PATTERN, group) for group in (1, 2)
    )
    salary = col("salary")
    parsed_fields = struct(
        parse_day_first(col("birth_date")).alias("dob"),
        parse_day_first(start).alias("start_date"),
        parse_day_first(end).alias("end_date"),
        when(salary.rlike(_SALARY_PATTERN), salary.try_cast("decimal(12,2)")).alias(
            "salary_amount"
        ),
    )
    # The generator blocks predicate pushdown, so each field is parsed once, not once per rule.
    parsed = _nullify_empty_strings(export).select("*", inline(array(parsed_fields)))
    has_valid_end = col("end_date").isNotNull() | col("work_period").endswith(
        _OPEN_END_SUFFIX
    )
    rules = [
        *map(required, REQUIRED_FIELDS),
        *(
            _format_rule(field, _NAME_PATTERN)
            for field in ("employee_name", "manager_name")
        ),
        *(
            _format_rule(field, _ADDRESS_PATTERN)
            for field in ("home_address", "department_address")
        ),
        Rule("birth_date_form", col("birth_date").isNull() | col("dob").isNotNull()),
        Rule("work_period_form", col("start_date").isNotNull() & has_valid_end),
        Rule("work_period_order", col("start_date") <= col("end_date")),
        Rule("salary_form", col("salary_amount").isNotNull()),
    ]
    return with_rejection_reason(parsed, rules)


def name_parts(column: str, prefix: str = "") -> list[Column]:
    """Split a person's name at its first space into `first_name` and `last_name`."""
    return _extract_groups(column, _NAME_PATTERN, ["first_name", "last_name"], prefix)


def address_parts(column: str, prefix: str = "") -> list[Column]:
    """Split an address into `ADDRESS_PARTS`."""
    return _extract_groups(column, _ADDRESS_PATTERN, ADDRESS_PARTS, prefix)


def format_address() -> Column:
    """Concatenate `ADDRESS_PARTS` into the export's address format."""
    return concat("city", lit(", "), "building_no", lit(" "), "street")


def split_composite_fields(export: DataFrame) -> DataFrame:
    """Split each line into typed atomic columns, which are null unless the line is `accepted`."""
    parsed_fields = struct(
        *name_parts("employee_name"),
        "dob",
        *address_parts("home_address", "home_"),
        *address_parts("department_address", "dep_"),
        *name_parts("manager_name", "manager_"),
        "start_date",
        "end_date",
        col("salary_amount").alias("salary"),
    )
    return (
        parse_lines(export)
        .withColumn("accepted", col(REASON_COLUMN).isNull())
        .withColumn("values", when(col("accepted"), parsed_fields))
        .select("line_id", "accepted", "values.*")
    )


def _nullify_empty_strings(export: DataFrame) -> DataFrame:
    return export.withColumns({field: empty_as_null(col(field)) for field in FIELDS})


def _format_rule(field: str, pattern: str) -> Rule:
    return Rule(f"{field}_form", col(field).rlike(pattern))


def _extract_groups(
    column: str, pattern: str, names: list[str], prefix: str
) -> list[Column]:
    return [
        regexp_extract(column, pattern, group).alias(prefix + name)
        for group, name in enumerate(names, start=1)
    ]
