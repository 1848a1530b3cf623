"""Every exact query returns the same columns, types and rows as its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from martwright.operators.slicing import MIN_SLICE_ROWS_SETTING
from martwright.plans.airline import sql as airline
from martwright.plans.marketing import sql as marketing
from martwright.plans.personnel import sql as personnel
from martwright.plans.quality import sql as quality
from martwright.plans.rentals import sql as rentals
from martwright.registry import QUERIES
from tests.support import assert_matches_sql, settings

# Maps each source dataset fixture to the Spark session config used to read it.
DATASET_CONFS = {
    "sample_dir": {},
    "messy_dir": {
        MIN_SLICE_ROWS_SETTING: 6,
        "spark.sql.session.timeZone": "Europe/Berlin",
    },
    "empty_dir": {},
}

APPROXIMATE_QUERIES = {
    "approx_daily_active_clients",
    "approx_delay_quantiles",
    "departure_delay_model",
}
# These depend on a table's state at every statement, and are compared with `row_models` instead.
ROW_MODEL_QUERIES = {"salary_order_deletes", "salary_order_direct_insert"}

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (airline, marketing, personnel, rentals)
    if hasattr(module, name.upper())
} | {
    "check_boarding_primary_key": quality.BOARDING_KEY_VIOLATIONS,
    "check_film_rules": quality.FILM_RULE_VIOLATIONS,
    "check_foreign_keys": quality.ORPHAN_KEYS,
    "check_hr_schema_rules": personnel.BROKEN_SCHEMA_RULES,
    "check_required_columns": quality.MISSING_REQUIRED_VALUES,
    "check_unique_client_emails": quality.SHARED_CLIENT_EMAILS,
    "stream_client_activity": marketing.CLIENT_MILESTONES,
    "stream_committed_changes": personnel.COMMITTED_CHANGES,
    "stream_flight_boardings": airline.FLIGHT_BOARDINGS,
    "stream_grade_guard": personnel.POSITION_GRADE_GUARD,
    "stream_position_table": personnel.POSITION_TABLE_MERGE,
    "stream_salary_audit": personnel.SALARY_AUDIT_HISTORY,
    "stream_salary_scd4": personnel.SALARY_SCD4_FLAGGED_HISTORY,
    "stream_staff_daily_sales": rentals.STAFF_DAILY_SALES,
}


def test_every_query_has_reference_sql_or_row_model_or_is_approximate():
    assert set(QUERIES) == set(REFERENCE_SQL) | ROW_MODEL_QUERIES | APPROXIMATE_QUERIES


@pytest.mark.parametrize(
    "wrong",
    ["SELECT city, airport_count + 1 AS airport_count FROM ({})", "{} OFFSET 1"],
)
def test_sql_comparison_detects_mismatch(spark, sample_dir, wrong):
    cities_df = QUERIES["multi_airport_cities"](spark, sample_dir)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            cities_df, wrong.format(airline.MULTI_AIRPORT_CITIES), sample_dir
        )


@pytest.fixture(scope="module", params=DATASET_CONFS)
def comparisons(request, spark) -> dict[str, Future]:
    """Compare selected queries with their SQL on one dataset, concurrently since each is small."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir
        )

    with settings(spark, DATASET_CONFS[request.param]), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
