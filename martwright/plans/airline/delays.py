"""Departure delay rankings, quantiles and forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, hour, lit, percentile_approx

from martwright.functions.dates import interval_to_seconds
from martwright.operators.ordering import desc
from martwright.operators.ranking import top_n
from martwright.operators.regression import fit_rates

DELAY_THRESHOLD = timedelta(minutes=15)
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def filter_departed(flights: DataFrame) -> DataFrame:
    """Return the flights that have an actual departure time."""
    return flights.filter(col("actual_departure").isNotNull())


def departure_delay() -> Column:
    """Return the departure delay as an interval, which is negative for early departures."""
    return col("actual_departure") - col("scheduled_departure")


def rank_longest_delays(flights: DataFrame, n: int) -> DataFrame:
    """Rank the `n` most delayed departures, breaking ties by lowest `flight_id`."""
    delays = filter_departed(flights).select(
        "flight_id", "flight_no", departure_delay().alias("delay")
    )
    return top_n(delays, [desc("delay"), "flight_id"], n).select(
        "flight_id",
        "flight_no",
        interval_to_seconds(col("delay")).alias("delay_seconds"),
        "place",
    )


def estimate_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate delay `QUANTILES` per airport with a mergeable sketch, avoiding a full sort."""
    probabilities = list(QUANTILES.values())
    estimates = percentile_approx(
        interval_to_seconds(departure_delay()), probabilities, _QUANTILE_ACCURACY
    )
    return (
        filter_departed(flights)
        .groupBy("departure_airport")
        .agg(
            count("*").alias("flight_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def forecast_lateness(flights: DataFrame, forecast_from: date) -> DataFrame:
    """Predict the late-departure probability of flights scheduled on or after `forecast_from`.

    The model is trained only on earlier flights. Its factors are departure hour and airport,
    because delays accumulate over the day and vary by airport. `was_late` is the actual outcome,
    used to evaluate the forecast, and is null until a flight departs.
    """
    labeled = flights.withColumns(
        {
            "hour": hour("scheduled_departure"),
            "was_late": departure_delay() > lit(DELAY_THRESHOLD),
        }
    )
    is_training = col("scheduled_departure").cast("date") < forecast_from
    factors = ["hour", "departure_airport"]
    training_counts = (
        filter_departed(labeled.filter(is_training))
        .groupBy(*factors)
        .agg(count("*").alias("n"), count_if("was_late").alias("total"))
    )
    forecast = fit_rates(training_counts, factors).predict(
        labeled.filter(~is_training), "late_probability"
    )
    return forecast.select("flight_id", "was_late", "late_probability")
