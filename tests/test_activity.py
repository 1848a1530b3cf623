"""Tests for sessionization and cohort retention against hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from martwright.folders import materialize
from martwright.plans.marketing.activity import compute_cohort_retention, sessionize
from tests.support import assert_rows_equal, get_final_plan, settings, table

HITS_SCHEMA = "client_id bigint, action_type string, hitdatetime timestamp_ntz"
PAYMENTS_SCHEMA = "customer_id bigint, amount decimal(12,2), payment_date timestamp_ntz"
SUNDAY_NIGHT = datetime(2005, 8, 7, 23, 45)


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    second_ts = SUNDAY_NIGHT + timedelta(minutes=30)
    third_ts = second_ts + timedelta(minutes=30, microseconds=1)
    hits = [(1, "visit", SUNDAY_NIGHT)] * 2 + [
        (1, None, second_ts),
        (1, "visit", second_ts),
    ]
    hits += [
        (1, "registration", third_ts),
        (None, "visit", third_ts),
        (1, "visit", None),
    ]
    assert_rows_equal(
        sessionize(table(spark, HITS_SCHEMA, hits)),
        [
            (1, 1, SUNDAY_NIGHT, second_ts, 3, False),
            (1, 2, third_ts, third_ts, 1, True),
        ],
    )


def test_partition_size_stays_bounded_for_large_input(spark):
    num_clients = 400 * spark.sparkContext.defaultParallelism
    hits_df = table(
        spark,
        HITS_SCHEMA,
        [(client_id, "visit", SUNDAY_NIGHT) for client_id in range(num_clients)],
    )
    with settings(spark, {"spark.martwright.rowsPerTask": 100}):
        sessions = (
            sessionize(hits_df)
            .select("*", spark_partition_id().alias("task"))
            .collect()
        )
    assert len(sessions) == num_clients
    assert max(Counter(row.task for row in sessions).values()) < 200


def test_deduplicates_hits_within_session(spark):
    timestamps = [SUNDAY_NIGHT + timedelta(seconds=7 * i) for i in range(300)]
    timestamps.append(timestamps[-1] + timedelta(minutes=30))
    hits_df = table(
        spark, HITS_SCHEMA, [(1, "visit", ts) for ts in timestamps] * 3
    ).repartition(5)
    assert_rows_equal(
        sessionize(hits_df), [(1, 1, SUNDAY_NIGHT, timestamps[-1], 301, False)]
    )


def test_unskewed_hits_are_shuffled_and_sorted_once(spark):
    hits = [(n % 7, "visit", SUNDAY_NIGHT + timedelta(minutes=n)) for n in range(100)]
    plan = get_final_plan(sessionize(table(spark, HITS_SCHEMA, hits)))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize(
    ("rows_per_task", "shuffles"), [(50, 3), (500, 4), (250_000, 1)]
)
def test_sessions_are_independent_of_hot_key_threshold(spark, rows_per_task, shuffles):
    second_ts = SUNDAY_NIGHT + timedelta(minutes=30)
    third_ts = second_ts + timedelta(minutes=30, microseconds=1)
    client_hits = [
        (None, SUNDAY_NIGHT),
        (None, second_ts),
        ("", second_ts),
        ("Registration", second_ts),
    ]
    client_hits += [
        ("registration", third_ts),
        ("registration ", third_ts),
        ("registration", None),
    ]
    copies_by_client = {1: 2, 2: 40, None: 60}
    hits = [
        (client_id, *hit)
        for client_id, copies in copies_by_client.items()
        for hit in client_hits * copies
    ]
    expected = [
        (1, SUNDAY_NIGHT, second_ts, 4, False),
        (2, third_ts, third_ts, 2, True),
    ]
    with settings(spark, {"spark.martwright.rowsPerTask": rows_per_task}):
        sessions_df = sessionize(materialize(table(spark, HITS_SCHEMA, hits)))
    assert_rows_equal(
        sessions_df,
        [(client_id, *session) for client_id in (1, 2) for session in expected],
    )
    assert get_final_plan(sessions_df).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "hits", [[], [(None, "visit", SUNDAY_NIGHT), (1, "visit", None)]]
)
def test_returns_no_sessions_without_valid_hits(spark, hits):
    assert_rows_equal(sessionize(table(spark, HITS_SCHEMA, hits)), [])


def test_cohort_retention_starts_on_monday_of_registration_week(spark):
    def days_after(days):
        return SUNDAY_NIGHT + timedelta(days)

    hits = [
        (1, "registration", days_after(0)),
        (2, "registration", days_after(-6)),
        (3, "visit", days_after(1)),
    ]
    hits += [
        (1, "visit", days_after(-7)),
        (1, "registration", days_after(1)),
        (1, None, days_after(2)),
    ]
    payments = [
        (1, Decimal(5), days_after(-6)),
        (1, Decimal(7), days_after(-7)),
        (2, Decimal(-2), days_after(15)),
    ]
    monday = date(2005, 8, 1)
    assert_rows_equal(
        compute_cohort_retention(
            table(spark, HITS_SCHEMA, hits), table(spark, PAYMENTS_SCHEMA, payments)
        ),
        [(monday, 0, 2, 2, 1, 5), (monday, 1, 2, 1, 0, None), (monday, 3, 2, 0, 0, -2)],
    )
