"""Error bounds of approximate queries, and forecast accuracy on held-out flights."""

from __future__ import annotations

import bisect
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, when

from martwright.plans.airline import delays
from martwright.plans.marketing.activity import estimate_daily_active_clients
from martwright.registry import QUERIES
from martwright.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, fetch_sql_rows, table

FORECAST_START_DATE = date(2019, 4, 10)


@pytest.fixture(params=["large", "messy", "empty"])
def data_dir(request, data_root, messy_dir, empty_dir):
    dataset_dirs = {
        "large": str(data_root / "sf0.1"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    return dataset_dirs[request.param]


def create_flights_df(spark, outcomes):
    """Build a flights DataFrame from (day of April 2019, hour, airport, delay minutes) tuples."""
    rows = []
    for flight_id, (day, hour, airport, delay_minutes) in enumerate(outcomes):
        scheduled_departure = datetime(2019, 4, day, hour)
        actual_departure = scheduled_departure + timedelta(minutes=delay_minutes)
        rows.append(
            (flight_id, "N", "T", airport, "Z", scheduled_departure, actual_departure)
        )
    return table(spark, SCHEMAS["flights"], rows)


def test_daily_active_client_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        """SELECT hitdatetime::DATE AS day, count(*), count(DISTINCT client_id)
           FROM user_activity_log WHERE client_id IS NOT NULL AND day IS NOT NULL
           GROUP BY day ORDER BY day""",
        data_dir,
    )
    estimated_rows = sorted(
        QUERIES["approx_daily_active_clients"](spark, data_dir).collect()
    )
    for (day, hit_count, client_count), row in zip(
        exact_rows, estimated_rows, strict=True
    ):
        assert (row.hit_day, row.hit_count) == (day, hit_count)
        assert abs(row.active_clients - client_count) <= max(2, 0.05 * client_count)


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates_and_partitioning(
    spark,
):
    hits_df = spark.range(0, 300_000, numPartitions=1).toDF("client_id")
    hits_df = hits_df.withColumn("hitdatetime", lit("2005-06-01").cast("timestamp_ntz"))
    duplicated_df = hits_df.union(hits_df).repartition(7)
    estimate, duplicated_estimate = (
        estimate_daily_active_clients(df).first().active_clients
        for df in (hits_df, duplicated_df)
    )
    assert estimate == duplicated_estimate == pytest.approx(300_000, rel=0.02)


def test_delay_quantile_rank_error_is_within_one_percent(spark, data_dir):
    delays_by_airport = defaultdict(list)
    for airport, delay in fetch_sql_rows(
        """SELECT departure_airport, epoch(actual_departure - scheduled_departure) AS delay
           FROM flights WHERE delay IS NOT NULL ORDER BY delay""",
        data_dir,
    ):
        delays_by_airport[airport].append(int(delay))
    rows = QUERIES["approx_delay_quantiles"](spark, data_dir).collect()
    assert sorted(row.departure_airport for row in rows) == sorted(delays_by_airport)
    for row in rows:
        values = delays_by_airport[row.departure_airport]
        count = len(values)
        tolerance = len(values) / 100 + 1
        assert row.flight_count == count
        assert row.p50_seconds <= row.p90_seconds <= row.p99_seconds
        for column, quantile in delays.QUANTILES.items():
            min_rank = values.index(row[column]) + 1
            max_rank = bisect.bisect_right(values, row[column])
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_forecast_beats_hourly_baseline_on_held_out_flights(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    [(baseline_mse,)] = fetch_sql_rows(
        f"""WITH outcomes AS (
                SELECT hour(scheduled_departure) AS hour,
                       scheduled_departure < '{FORECAST_START_DATE}' AS is_past,
                       (actual_departure > scheduled_departure + INTERVAL 15 MINUTE)::INT AS late
                FROM flights)
            SELECT avg((late - share) ** 2) FROM outcomes
            JOIN (SELECT hour, avg(late) AS share FROM outcomes WHERE is_past GROUP BY hour)
            USING (hour) WHERE NOT is_past""",
        data_dir,
    )
    predictions = QUERIES["departure_delay_model"](spark, data_dir).dropna().collect()
    model_mse = fmean((row.was_late - row.late_probability) ** 2 for row in predictions)
    assert len(predictions) > 1000
    assert model_mse < 0.95 * baseline_mse


def test_every_held_out_flight_has_label_and_probability(spark, data_dir):
    forecast_df = QUERIES["departure_delay_model"](spark, data_dir)
    expected_labels = fetch_sql_rows(
        f"""SELECT flight_id, actual_departure > scheduled_departure + INTERVAL 15 MINUTE
            FROM flights WHERE scheduled_departure >= '{FORECAST_START_DATE}'""",
        data_dir,
    )
    assert_rows_equal(forecast_df.drop("late_probability"), expected_labels)
    assert all(0 <= row.late_probability <= 1 for row in forecast_df.collect())


def test_held_out_labels_do_not_leak_into_forecast(spark, sample_dir):
    flights_df = read_table(spark, sample_dir, "flights")
    is_training = col("scheduled_departure") < FORECAST_START_DATE
    masked_df = flights_df.withColumn(
        "actual_departure", when(is_training, col("actual_departure"))
    )
    forecast_df, masked_forecast_df = (
        delays.forecast_lateness(df, FORECAST_START_DATE)
        for df in (flights_df, masked_df)
    )
    assert_rows_equal(
        forecast_df.drop("was_late"), masked_forecast_df.drop("was_late").collect()
    )


def test_smoothing_preserves_deterministic_hourly_pattern(spark):
    outcomes = [
        (day, hour, airport, 60 if hour == 20 else 0)
        for day in (1, 2, 11)
        for hour in (8, 20)
        for airport in "AB"
    ]
    predictions = delays.forecast_lateness(
        create_flights_df(spark, outcomes), FORECAST_START_DATE
    ).collect()
    assert [row.late_probability for row in predictions] == [
        float(row.was_late) for row in predictions
    ]


def test_forecast_defaults_to_fifty_percent_without_training_data(spark):
    flights_df = create_flights_df(spark, [(11, 8, "A", 30)])
    assert_rows_equal(
        delays.forecast_lateness(flights_df, FORECAST_START_DATE), [(0, True, 0.5)]
    )
