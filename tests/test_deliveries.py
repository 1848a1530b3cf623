"""Incremental loads of personnel exports and client files. All personal data is fictional."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from martwright.operators.comparison import diff_tables, diff_versions
from martwright.operators.constraints import ConstraintViolation
from martwright.plans.marketing import clients
from martwright.plans.personnel import normalization
from martwright.plans.personnel.deliveries import merge_export, find_schema_violations
from martwright.plans.personnel.normalization import REJECTED, TABLES, PersonnelTables
from martwright.sources.tables import SCHEMAS
from martwright.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, table

OFFICE = "Desk;Ash, 1 Mill Row"
FIRST_DELIVERY_LINES = [
    f"Mo Oak;;mo@x;Yew, 5 Elm Way;Clerk;{OFFICE};Al Fir;01.01.2015 - now;100",
    f"Zed Box;;zed@x;Yew, 5 Elm Way;Clerk;{OFFICE};;01.01.2016 - now;90",
]
SECOND_DELIVERY_LINES = [
    f"Mo Oak;;mo@x;Ash, 2 Bay Rd;Clerk;{OFFICE};Al Fir;01.01.2015 - 31.12.2022;0100",
    f"Mo Oak;;mo@x;Ash, 2 Bay Rd;Boss;{OFFICE};Al Fir;01.01.2023 - now;150",
    f"Al Fir;;al@x;Ash, Studio 1234 Bay Rd;Boss;{OFFICE};;01.01.2023 - now;200",
    f"Nameless;;no@x;Ash, 2 Bay Rd;Boss;{OFFICE};;01.01.2023 - now;200",
]


def create_hr_export_df(spark, lines):
    rows = [(line_id, *line.split(";")) for line_id, line in enumerate(lines)]
    return table(spark, SCHEMAS["hr_export"], rows)


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    """Load both exports, failing the second merge after ID assignment and then retrying it."""
    location = str(tmp_path_factory.mktemp("merged"))
    PersonnelTables.from_export(
        Warehouse(spark, location), create_hr_export_df(spark, FIRST_DELIVERY_LINES)
    ).build_all()
    with mock.patch.object(
        PersonnelTables, "build", side_effect=OSError
    ), pytest.raises(OSError):
        merge_export(
            Warehouse(spark, location),
            create_hr_export_df(spark, SECOND_DELIVERY_LINES),
            1,
        )
    merge_export(
        Warehouse(spark, location), create_hr_export_df(spark, SECOND_DELIVERY_LINES), 1
    )
    return Warehouse(spark, location)


def test_existing_ids_are_stable_when_new_keys_sort_first(merged):
    assert_rows_equal(merged.read("position"), [(1, "Clerk", 1, 1), (2, "Boss", 1, 1)])
    addresses_df = merged.read("address_home").select("address_id", "building_no")
    assert_rows_equal(addresses_df, [(1, "5"), (2, "2"), (3, "Studio 1234")])
    salary_orders_df = merged.read("employee_salary").drop("effective_date")
    assert_rows_equal(
        salary_orders_df, [(1, 1, 100), (2, 2, 90), (3, 1, 150), (4, 4, 200)]
    )


def test_merge_updates_addresses_and_retains_old_person_row_of_hired_manager(merged):
    persons_df = merged.read("person").select("person_id", "first_name", "address_id")
    assert_rows_equal(
        persons_df, [(1, "Mo", 2), (2, "Zed", 1), (3, "Al", None), (4, "Al", 3)]
    )
    assert_rows_equal(
        merged.read("employee").drop("person_id"),
        [(1, 2, "mo@x", 4), (2, 1, "zed@x", None), (4, 2, "al@x", None)],
    )


def test_later_export_closes_open_period(merged):
    periods_df = (
        merged.read("duration").filter("emp_id = 1").select("position_id", "leave_date")
    )
    assert_rows_equal(periods_df, [(1, date(2022, 12, 31)), (2, None)])


def test_replaying_old_delivery_is_idempotent(spark, merged):
    snapshot = {name: merged.read(name).collect() for name in TABLES}
    merge_export(merged, create_hr_export_df(spark, FIRST_DELIVERY_LINES), 0)
    for name, rows in snapshot.items():
        assert_rows_equal(merged.read(name), rows)
    assert_rows_equal(
        merged.read(REJECTED).select("delivery_no", "reason"),
        [(1, "employee_name_form")],
    )


def test_only_lines_that_may_lack_ids_are_scanned_for_new_keys(spark, warehouse):
    def merge_and_get_scanned_emails(lines, delivery_no):
        with mock.patch.object(
            normalization, "conform", wraps=normalization.conform
        ) as conform_spy:
            merge_export(
                Warehouse(spark, warehouse.location),
                create_hr_export_df(spark, lines),
                delivery_no,
            )
        call_args = (call.args for call in conform_spy.call_args_list)
        [salary_orders_df] = [
            df
            for df, _, constants in call_args
            if constants == {"table_name": "employee_salary"}
        ]
        return {row.email for row in salary_orders_df.collect()}

    assert merge_and_get_scanned_emails(FIRST_DELIVERY_LINES[:1], 0) == {"mo@x"}
    assert merge_and_get_scanned_emails(FIRST_DELIVERY_LINES, 1) == {"zed@x"}
    failure_patch = mock.patch.object(
        PersonnelTables, "assign_ids", side_effect=OSError
    )
    with failure_patch, pytest.raises(OSError):
        merge_and_get_scanned_emails(SECOND_DELIVERY_LINES, 2)
    assert merge_and_get_scanned_emails(FIRST_DELIVERY_LINES, 3) == {
        "mo@x",
        "zed@x",
        "al@x",
    }


def test_merge_shares_scans_of_accepted_lines(spark, warehouse):
    original_write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        merge_export(warehouse, create_hr_export_df(spark, FIRST_DELIVERY_LINES), 0)
    written_dfs = [call.args[0]._df for call in write_spy.call_args_list]
    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString() for df in written_dfs
    )
    # One scan each for manager names, salary orders, the other keys, latest lines and durations.
    assert plans.count(f".{normalization.ACCEPTED}[") == 5


def test_merge_handles_duplicate_lines_shared_names_and_empty_export(spark, warehouse):
    common_fields = f"Yew, 5 Elm Way;Clerk;{OFFICE}"
    lines = [
        f"Mo Oak;;z@x;{common_fields};Al Fir;01.01.2015 - now;100",
        f"Mo Oak;;a@x;{common_fields};;01.01.2015 - now;100",
        f"Bo Yew;;b@x;{common_fields};Mo Oak;01.01.2015 - now;100",
        f"Al Fir;;;{common_fields};Cy Box;01.01.2015 - now;100",
    ]
    merge_export(warehouse, create_hr_export_df(spark, []), 0)
    merge_export(
        warehouse,
        create_hr_export_df(spark, lines).union(create_hr_export_df(spark, lines)),
        1,
    )
    persons_df = warehouse.read("person").select("person_id", "first_name")
    assert_rows_equal(persons_df, [(1, "Mo"), (2, "Bo"), (3, "Mo"), (4, "Al")])
    managers_df = warehouse.read("employee").select("email", "manager_person_id")
    assert_rows_equal(managers_df, [("a@x", None), ("b@x", 1), ("z@x", 4)])
    assert_rows_equal(
        warehouse.read(REJECTED).select("reason"), [("email_required",)] * 2
    )


def test_latest_delivery_shortens_or_reopens_period_regardless_of_year(
    spark, warehouse
):
    for delivery_no, end_dates in enumerate(
        [["31.12.9999", "01.01.1950"], ["31.12.1969", "now"]]
    ):
        lines = [
            f"Mo Oak;;{name}@x;Yew, 5 Elm Way;Clerk;{OFFICE};;01.01.1940 - {leave_date};100"
            for name, end_date in zip("ab", end_dates, strict=True)
            for leave_date in (end_date, "01.01.1941")
        ]
        merge_export(warehouse, create_hr_export_df(spark, lines), delivery_no)
    periods_df = warehouse.read("duration").select("emp_id", "leave_date")
    assert_rows_equal(periods_df, [(1, date(1969, 12, 31)), (2, None)])


def test_merged_tables_cannot_be_reinitialized(spark, merged):
    with pytest.raises(ValueError, match="later deliveries"):
        PersonnelTables.from_export(
            merged, create_hr_export_df(spark, FIRST_DELIVERY_LINES)
        )


def test_audit_reports_length_violations_and_missing_employees(spark):
    first_df, second_df = (
        create_hr_export_df(spark, lines).withColumn("delivery_no", lit(delivery_no))
        for delivery_no, lines in enumerate(
            [FIRST_DELIVERY_LINES, SECOND_DELIVERY_LINES]
        )
    )
    expected = [(1, "building_no", "Studio 1234"), (1, "history_employee", "zed@x")]
    assert_rows_equal(find_schema_violations(first_df.union(second_df)), expected)


def test_diff_tables_is_positional_null_safe_and_ignores_duplicates(spark):
    old_df = table(
        spark, "b string, a int", [(None, 1), ("x", 2), ("x", 2), ("y", None), ("z", 3)]
    )
    new_df = table(
        spark, "a string, b int", [("", 1), ("x", 2), ("y", None), ("Z", 3), ("Z", 3)]
    )
    changes_df = diff_tables(old_df, new_df)
    assert changes_df.columns == ["a", "b", "change_kind"]
    expected = [
        ("", 1, "added"),
        ("Z", 3, "added"),
        (None, 1, "removed"),
        ("z", 3, "removed"),
    ]
    assert_rows_equal(changes_df, expected)


def test_diff_versions_compares_with_previous_existing_version(spark):
    df = table(
        spark, "v int, t string", [(0, "a"), (3, "a"), (7, "b"), (9, "a"), (9, "b")]
    )
    expected = [(7, "b", "added"), (7, "a", "removed"), (9, "a", "added")]
    assert_rows_equal(diff_versions(df, "v"), expected)


def write_client_file(directory, filename, line_ending, *lines):
    (directory / filename).write_bytes(
        line_ending.join(["a header", *lines, ""]).encode()
    )
    return str(directory / filename)


def test_appending_client_files_to_existing_load_is_idempotent(
    spark, warehouse, tmp_path
):
    clients.load_client_files(
        warehouse, write_client_file(tmp_path, "0.csv", "\n", "1,1,,,,,Ash")
    )
    first_path = write_client_file(
        tmp_path, "1.csv", "\n", "1,,,,,Elm", "2,,,,,Oak", *["3,,,,,Yew"] * 2
    )
    second_path = write_client_file(
        tmp_path, "2.csv", "\r\n", "2,,,,,", '3,,,,,"Fir\r\nEnd"', ",,,,,Box"
    )
    for delivery_no, path in [(1, first_path), (2, second_path), (1, first_path)]:
        clients.append_client_files(
            Warehouse(spark, warehouse.location), path, delivery_no
        )
    stored_df = warehouse.read(clients.CLIENTS).select("client_id", "client_city")
    assert_rows_equal(stored_df, [(1, "Ash"), (2, "Oak"), (3, "Fir\r\nEnd")])
    assert_rows_equal(
        clients.build_delivery_report(warehouse).select(
            "delivery_no", "client_id", "status"
        ),
        [
            *[
                (1, 1, "already_stored"),
                (1, 2, "loaded"),
                *[(1, 3, "duplicate_key")] * 2,
            ],
            *[(2, 2, "already_stored"), (2, 3, "loaded"), (2, None, "null_key")],
        ],
    )


def test_strict_mode_rejects_entire_client_delivery(warehouse, tmp_path):
    path = write_client_file(tmp_path, "1.csv", "\n", "1,,,,,Ash", f"2,,,,,{'x' * 101}")
    with pytest.raises(ConstraintViolation, match="too_long"):
        clients.append_client_files(warehouse, path, 1, strict=True)
    assert not warehouse.exists(clients.CLIENTS)
