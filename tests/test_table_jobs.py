"""Tests for marketing and catalog job steps that are not visible in the returned rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from martwright.plans.marketing import clients, mart
from martwright.plans.marketing import sql as marketing_sql
from martwright.plans.rentals import catalog
from martwright.plans.rentals import sql as rentals_sql
from martwright.registry import QUERIES
from tests.support import assert_matches_sql, assert_rows_equal, table

AGES_SCHEMA = "line_id bigint, client_id bigint, age int"


def run_age_backfill(spark, warehouse, age_rows):
    warehouse.replace(clients.CLIENTS, table(spark, "client_id bigint", [(1,), (2,)]))
    warehouse.replace(clients.AGE_STAGING, table(spark, AGES_SCHEMA, age_rows))
    clients.backfill_ages(warehouse)


def test_staging_is_dropped_when_all_rows_reconcile(spark, warehouse):
    run_age_backfill(spark, warehouse, [(1, 1, 30), (2, 1, 30)])
    clients.backfill_ages(warehouse)
    assert clients.reconcile_ages(warehouse).isEmpty()
    assert_rows_equal(warehouse.read(clients.CLIENTS), [(1, 30), (2, None)])
    assert not warehouse.exists(clients.AGE_STAGING)


def test_staging_is_retained_and_conflicts_are_quarantined(spark, warehouse):
    conflicting_rows = [(1, 1, 30), (2, 1, 31)]
    run_age_backfill(spark, warehouse, [*conflicting_rows, (3, 2, 40)])
    assert clients.reconcile_ages(warehouse).count() == 2
    assert_rows_equal(warehouse.read(clients.AGE_CONFLICTS), conflicting_rows)
    assert warehouse.read(clients.AGE_STAGING).count() == 3


def test_mart_job_overwrites_existing_mart_and_is_idempotent(
    spark, messy_dir, warehouse
):
    warehouse.replace(mart.MART, spark.range(3))
    for _ in range(2):
        QUERIES["client_activity_mart"](spark, messy_dir, location=warehouse.location)
        assert_matches_sql(
            warehouse.read(mart.MART), marketing_sql.CLIENT_ACTIVITY_MART, messy_dir
        )
    reasons = {row.reason for row in warehouse.read(clients.REJECTED_LINES).collect()}
    assert reasons == {"null_key", "duplicate_key", "too_long"}


def test_payment_job_drops_copy_and_is_idempotent(spark, messy_dir, warehouse):
    for _ in range(2):
        summary_df = QUERIES["payment_table_write"](
            spark, messy_dir, location=warehouse.location
        )
    assert not warehouse.exists("payment_copy")
    assert_matches_sql(summary_df, rentals_sql.PAYMENT_TABLE_WRITE, messy_dir)


def test_catalog_quarantines_invalid_rows_and_rate_overflows(spark, warehouse):
    input_rows = [
        (1, "Fine", 2000, Decimal("2.99"), 195),
        (2, "Dear", None, Decimal("99.00"), 60),
        (3, None, 2000, Decimal("150.00"), 60),
    ]
    films = catalog.FilmCatalog(warehouse)
    films.create()
    films.load(table(spark, catalog.DELIVERY_SCHEMA, input_rows))
    films.raise_rates(Decimal("1.41"))
    films.insert(table(spark, "film_duration int, film_name string", [(30, "Short")]))
    assert_rows_equal(
        films.with_hours().select("film_name", "film_rental_rate", "duration_hours"),
        [
            ("Fine", Decimal("4.40"), Decimal("3.3")),
            ("Dear", Decimal("99.00"), Decimal("1.0")),
            ("Short", Decimal("0.99"), Decimal("0.5")),
        ],
    )
    rejected_df = warehouse.read(catalog.QUARANTINE).select("film_id", "reason")
    assert_rows_equal(rejected_df, [(2, "raised_rate_precision"), (3, "name_required")])


def test_one_invalid_film_fails_entire_insert(spark, warehouse):
    films = catalog.FilmCatalog(warehouse)
    films.create()
    with pytest.raises(SparkRuntimeException, match="duration_positive"):
        films.insert(
            table(spark, "film_name string, film_duration int", [("A", 9), ("B", 0)])
        )
    assert films.read().isEmpty()


def test_catalog_job_retains_only_report_and_quarantine_tables(
    spark, messy_dir, warehouse
):
    QUERIES["film_catalog_lifecycle"](spark, messy_dir, location=warehouse.location)
    tables = spark.catalog.listTables(warehouse.database)
    assert {t.name for t in tables if not t.isTemporary} == {
        "film_hours",
        catalog.QUARANTINE,
    }
