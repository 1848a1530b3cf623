"""The normalized tables match the HR export and are identical across reruns."""

from __future__ import annotations

from datetime import date

import pytest

from martwright.operators.constraints import audit_constraints
from martwright.plans.personnel.normalization import CONSTRAINTS, REJECTED, TABLES
from martwright.plans.personnel.queries import hr_export_normalize
from martwright.sources.warehouse import Warehouse
from tests.support import assert_rows_equal

# All people and addresses are fictional.
OFFICE = "Desk;Ash, 1 Mill Row"
HR_EXPORT_LINES = [
    f"Ann Oak;01.02.1980;ann@x;Ash, 5 Elm Way;Clerk;{OFFICE};Cy Fir;01.01.2015 - 31.01.2016;100",
    f"Ann Oak;01.02.1980;ann@x;Ash, 5 Elm Way;Clerk;{OFFICE};Cy Fir;01.06.2016 - 31.12.2017;110",
    f"Ann Oak;01.02.1980;ann@x;Yew, Studio 2 Bay Rd;Lead;{OFFICE};Bo de Vry;01.01.2018 - now;150",
    f"Bo de Vry;;bo@x;Ash, 5 Elm Way;Lead;{OFFICE};;01.01.2012 - now;200",
    f"Di Box;31.02.1990;di@x;Ash, 9 Elm Way;Clerk;{OFFICE};Cy Fir;01.01.2019 - now;90",
]


def run_normalization(spark, folder, warehouse_name):
    location = str(folder / warehouse_name)
    hr_export_normalize(
        spark, str(folder), files=str(folder / "export.csv"), location=location
    )
    return Warehouse(spark, location)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    csv_text = "".join(
        f"{line}{';' * 16}\r\n" for line in ["\ufeffheader", *HR_EXPORT_LINES]
    )
    (folder / "export.csv").write_bytes(csv_text.encode())
    return folder


@pytest.fixture(scope="module")
def stored(spark, folder):
    return run_normalization(spark, folder, "tables")


def test_persons_have_latest_address_and_include_external_managers(stored):
    persons_df = stored.read("person").join(
        stored.read("address_home"), "address_id", "left"
    )
    assert_rows_equal(
        persons_df.drop("address_id"),
        [
            (1, "Ann", "Oak", date(1980, 2, 1), "Yew", "Studio 2", "Bay Rd"),
            (2, "Bo", "de Vry", None, "Ash", "5", "Elm Way"),
            (3, "Cy", "Fir", None, None, None, None),
        ],
    )


def test_employees_reference_latest_position_and_manager(stored):
    assert_rows_equal(stored.read("position"), [(1, "Clerk", 1, 1), (2, "Lead", 1, 1)])
    assert_rows_equal(
        stored.read("employee"), [(1, 1, 2, "ann@x", 2), (2, 2, 2, "bo@x", None)]
    )


def test_periods_in_same_position_are_merged_across_gaps(stored):
    assert_rows_equal(
        stored.read("duration"),
        [
            (1, 1, date(2015, 1, 1), date(2017, 12, 31)),
            (1, 2, date(2018, 1, 1), None),
            (2, 2, date(2012, 1, 1), None),
        ],
    )


def test_each_salary_creates_employee_salary_order(stored):
    salary_orders_df = stored.read("employee_salary").drop("effective_date")
    assert_rows_equal(
        salary_orders_df, [(1, 1, 100), (2, 1, 110), (3, 1, 150), (4, 2, 200)]
    )


def test_invalid_line_is_quarantined_unchanged_with_line_id_and_reason(stored):
    rejected_df = stored.read(REJECTED).select("line_id", "birth_date", "reason")
    assert_rows_equal(rejected_df, [(5, "31.02.1990", "birth_date_form")])


def test_constraints_detect_orphaned_foreign_keys(stored):
    def read_with_missing_person(name):
        return stored.read(name).filter(
            "person_id <> 2" if name == "person" else "true"
        )

    expected = [("employee_person", "2", 1), ("employee_manager", "2", 1)]
    assert_rows_equal(
        audit_constraints(CONSTRAINTS, read_with_missing_person), expected
    )


def test_normalization_is_idempotent(spark, folder, stored):
    snapshot = {name: stored.read(name).collect() for name in TABLES}
    rerun_warehouse = run_normalization(spark, folder, "tables")
    for name, rows in snapshot.items():
        assert_rows_equal(rerun_warehouse.read(name), rows)
