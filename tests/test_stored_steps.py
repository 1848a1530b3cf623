"""Tests for tables and views that jobs create as side effects, separate from their returned rows."""

from __future__ import annotations

import pytest

from martwright.plans.airline import sql as airline
from martwright.plans.marketing import sql as marketing
from martwright.plans.personnel import sql as personnel
from martwright.registry import QUERIES
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, fetch_sql_rows

# Job name -> (table the job must write, reference SQL for a subset of that table's columns).
STORED_TABLE_CHECKS = {
    "dictionary_bridge_build": (
        "names_too_long",
        """SELECT line_id, field, name
           FROM hr_export UNPIVOT (name FOR field IN (position_title, department, manager_name))
           WHERE length(name) > 50""",
    ),
    "client_contact_update": (
        "contact_staging_refused",
        """SELECT client_id, client_city, 'too_long' AS reason
           FROM crm_feed WHERE file_kind = 'clients' AND client_id IS NOT NULL
           WINDOW own AS (PARTITION BY client_id)
           QUALIFY count(*) OVER own > 1 AND line_id = max(line_id) OVER own
               AND length(client_city) > 100""",
    ),
    "hr_export_salary_history": (
        "export_salary",
        f"""SELECT email, effective_date, salary_new AS salary
            FROM ({personnel.HR_EXPORT_SALARY_HISTORY}) WHERE is_current""",
    ),
    "source_system_register": (
        "source_systems",
        f"SELECT source_id, source_code, source_name FROM ({marketing.SOURCE_SYSTEM_REGISTER})",
    ),
    "salary_change_rejects": (
        "salary_statements_refused",
        personnel.SALARY_CHANGE_REJECTS,
    ),
    "position_grade_guard": ("position_statements", personnel.POSITION_GRADE_GUARD),
}


@pytest.mark.parametrize("name", STORED_TABLE_CHECKS)
def test_job_writes_expected_table(spark, data_root, warehouse, name):
    data_dir, (table_name, sql) = str(data_root / "sf0.1"), STORED_TABLE_CHECKS[name]
    QUERIES[name](spark, data_dir, location=warehouse.location)
    expected = fetch_sql_rows(sql, data_dir)
    assert expected
    assert_rows_equal(
        warehouse.read(table_name).select(run_sql(sql, data_dir).column_names), expected
    )


def test_unconnected_city_pairs_registers_temp_view(spark, messy_dir):
    spark.catalog.dropTempView("unconnected_city_pairs")
    QUERIES["unconnected_city_pairs"](spark, messy_dir)
    view_df = spark.table("unconnected_city_pairs")
    assert_matches_sql(view_df, airline.UNCONNECTED_CITY_PAIRS, messy_dir)
