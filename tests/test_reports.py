"""Edge cases in the reports' business rules, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from martwright.operators.periods import (
    aggregate_as_of_month_ends,
    count_members_at_month_ends,
    find_gaps_and_overlaps,
)
from martwright.plans.airline import network, occupancy
from martwright.plans.rentals import features, payments, sales
from martwright.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, table

NOON = datetime(2005, 8, 31, 12)
CUSTOMERS_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, country string"
)


@pytest.fixture
def source(spark):
    """Return a factory that builds a source table from tuples for a subset of its columns."""

    def create_source_df(name, columns, *rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return table(spark, SCHEMAS[name], records)

    return create_source_df


def test_occupancy_of_empty_overbooked_and_simultaneous_flights(source):
    next_hour = NOON + timedelta(hours=1)
    next_day = NOON + timedelta(days=1)
    flights_df = source(
        "flights",
        "flight_id aircraft_code departure_airport actual_departure",
        (1, "small", "A", NOON),
        (2, "small", "A", next_hour),
        (3, "bare", "A", next_hour),
        (4, "small", "A", next_day),
        (5, "small", "A", None),
    )
    aircrafts_df = source(
        "aircrafts", "aircraft_code seats", ("small", list("abc")), ("bare", [])
    )
    tickets_df = source("ticket_flights", "ticket_no flight_id", ("t", 2), ("t", 3))
    passes_df = source(
        "boarding_passes",
        "ticket_no flight_id seat_no",
        *[("t", 2, "a")] * 4,
        ("t", 3, "a"),
        ("no ticket", 4, "a"),
    )
    columns = ["flight_id", "free_places", "free_percent", "passengers_so_far"]
    assert_rows_equal(
        occupancy.compute_ticketed_occupancy(
            flights_df, tickets_df, passes_df, aircrafts_df
        ).select(*columns),
        [(1, 3, 100, 0), (2, -1, -33, 5), (3, None, None, 5), (4, 3, 100, 0)],
    )
    assert_rows_equal(
        occupancy.compute_boarded_occupancy(flights_df, passes_df, aircrafts_df).select(
            *columns
        ),
        [(2, -1, -33, 5), (3, None, None, 5), (4, 2, 66, 1)],
    )


def test_one_way_route_connects_cities_in_one_direction(source):
    airport_rows = [("A", "A"), ("A2", "A"), ("B", "B"), ("C", "C")]
    airports_df = source("airports", "airport_code city", *airport_rows)
    flights_df = source(
        "flights", "departure_airport arrival_airport", ("B", "A2"), ("A", "C")
    )
    pairs_df = network.find_unconnected_cities(flights_df, airports_df)
    assert_rows_equal(pairs_df, [("C", "A", True), ("C", "B", False)])


def test_rental_counts_group_by_name_with_null_name_and_zero_for_unrented_film(
    spark, source
):
    film_df = source(
        "film", "film_id special_features", (1, ["x", "more x"]), (2, ["x"])
    )
    rental_df = source("rental", "film_id customer_id", (1, 7), (1, 8))
    customers_df = table(
        spark, CUSTOMERS_SCHEMA, [(7, "Ann", "Oak", None), (8, "Ann", "Oak", None)]
    )
    assert_rows_equal(
        features.count_rentals_by_name(film_df, rental_df, customers_df, "x"),
        [("Ann Oak", 2), (None, 0)],
    )


def test_first_sale_is_found_after_many_unmatched_payments(spark, source):
    rows = [(n, 1, 7, 1 if n >= 300 else None, NOON) for n in range(302)] + [
        (900, 2, 7, 1, NOON)
    ]
    first_sales_df = sales.find_first_sales(
        source(
            "payment", "payment_id staff_id customer_id rental_id payment_date", *rows
        ),
        source("rental", "rental_id film_id", (1, 5)),
        source("film", "film_id", (5,)),
        table(spark, CUSTOMERS_SCHEMA, [(7, "Ann", "Oak", None)]),
    )
    assert_rows_equal(
        first_sales_df.select("staff_id", "payment_id"), [(1, 300), (2, 900)]
    )


def test_customer_is_excluded_when_latest_payment_failed(source):
    previous_day = NOON - timedelta(days=1)
    rows = [(1, 7, 5, previous_day), (2, 7, 0, NOON), (3, 8, 5, NOON), (4, 8, -5, NOON)]
    payment_df = source("payment", "payment_id customer_id amount payment_date", *rows)
    assert_rows_equal(
        payments.get_latest_if_successful(payment_df).select("payment_id"), [(3,), (4,)]
    )


def test_cumulative_sales_are_chronological_across_month_boundary(source):
    rows = [(1, Decimal(5), NOON), (1, Decimal(2), NOON + timedelta(days=1))]
    payment_df = source("payment", "staff_id amount payment_date", *rows)
    assert_rows_equal(
        sales.compute_cumulative_sales(payment_df, date(2005, 8, 31), date(2005, 9, 1)),
        [(1, "31.08.2005", 5, 5), (1, "01.09.2005", 2, 7)],
    )


@pytest.fixture
def periods(spark):
    rows = [
        (1, "desk", "ann", date(2020, 1, 5), date(2020, 2, 28)),
        (2, "desk", "ann", date(2020, 1, 31), date(2020, 2, 1)),
        (3, "desk", "ann", date(2020, 3, 2), None),
        (4, "desk", "bo", date(2020, 3, 1), date(2020, 3, 31)),
        (5, "desk", "bo", date(2020, 4, 1), date(2020, 4, 29)),
    ]
    return table(spark, "id int, unit string, who string, start date, end date", rows)


def test_counts_distinct_members_active_at_month_end(periods):
    counts_df = count_members_at_month_ends(
        periods, "unit", "who", "start", "end"
    ).drop("unit")
    assert_rows_equal(
        counts_df,
        [(date(2020, 1, 31), 1), (date(2020, 3, 31), 2), (date(2020, 4, 30), 1)],
    )


def test_gaps_and_overlaps_are_measured_against_all_earlier_periods(periods):
    result_df = find_gaps_and_overlaps(periods, "who", "start", "end", "id")
    assert_rows_equal(
        result_df.select("id", "problem", "days"), [(2, "overlap", 2), (3, "gap", 2)]
    )


def test_values_are_forward_filled_through_months_without_changes(periods):
    salary_orders_df = periods.withColumn("pay", periods.id * 10)
    assert_rows_equal(
        aggregate_as_of_month_ends(salary_orders_df, "who", "start", "id", "pay"),
        [
            (date(2020, 1, 31), 1, 20),
            (date(2020, 2, 29), 1, 20),
            (date(2020, 3, 31), 2, 70),
            (date(2020, 4, 30), 2, 80),
        ],
    )
